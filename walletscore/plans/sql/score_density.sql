-- after: clean_transactions, wallet_base, scoring_base
-- Gaussian kernel density of the scores on 200 points from min to max.
, st AS (
    SELECT count(*) AS n, stddev_samp(score) AS s, min(score) AS lo, max(score) AS hi FROM final_scores
),
grid AS (
    SELECT CAST(i AS INTEGER) AS point, lo + i * ((hi - lo) / 199.0) AS x, n, s * pow(n, -1 / 5) AS h, lo, hi
    FROM st, range(0, 200) r(i)
    WHERE n >= 2 AND s > 0
),
dens AS (
    SELECT g.point, g.x, sum(exp(-((g.x - f.score) ^ 2) / (2 * g.h * g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density,
           g.n, g.lo, g.hi
    FROM grid g, final_scores f GROUP BY g.point, g.x, g.n, g.h, g.lo, g.hi
)
SELECT point, x, density, density * n * (hi - lo) / 50 AS scaled_count FROM dens ORDER BY point
