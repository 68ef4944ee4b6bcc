-- after: clean_transactions, wallet_base, scoring_base
-- Top-1000 overlap with the base leaderboard over a 0.05 grid of weightings.
, grid AS (
    SELECT a.a / 20 AS health, b.b / 20 AS trust, (20 - a.a - b.b) / 20 AS risk
    FROM range(0, 21) a(a), range(0, 21) b(b) WHERE a.a + b.b <= 20
),
points AS (
    SELECT health, trust, risk FROM grid
    UNION ALL
    SELECT CAST('0.45' AS DOUBLE), CAST('0.35' AS DOUBLE), CAST('0.20' AS DOUBLE)
),
point_raw AS (
    SELECT p.health AS ph, p.trust AS pt, p.risk AS pr, s.wallet, s.ever_liquidated, s.repayment_ratio,
           s.health_score * p.health + s.trust_score * p.trust + s.risk_score * p.risk AS w
    FROM final_scores s, (SELECT DISTINCT * FROM points) p
),
point_top AS (
    SELECT * FROM (
        SELECT ph, pt, pr, wallet, row_number() OVER (PARTITION BY ph, pt, pr ORDER BY score DESC, wallet) AS rank FROM (
            SELECT ph, pt, pr, wallet,
                   CAST(round_even(least(greatest(
                       CASE WHEN repayment_ratio < 0.8 THEN (CASE WHEN ever_liquidated = 1 THEN w * 0.2 ELSE w END) * 0.5
                            ELSE (CASE WHEN ever_liquidated = 1 THEN w * 0.2 ELSE w END) END, 0.0), 1.0) * 100, 0) AS INTEGER) AS score
            FROM point_raw
        )
    ) WHERE rank <= 1000
),
base_top AS (
    SELECT wallet FROM point_top WHERE ph = CAST('0.45' AS DOUBLE) AND pt = CAST('0.35' AS DOUBLE) AND pr = CAST('0.20' AS DOUBLE)
),
sizes AS (SELECT ph, pt, pr, count(*) AS size FROM point_top GROUP BY ph, pt, pr),
shared AS (SELECT ph, pt, pr, count(*) AS overlap FROM point_top JOIN base_top USING (wallet) GROUP BY ph, pt, pr)
SELECT g.health, g.trust, g.risk, CAST(coalesce(sh.overlap, 0) AS BIGINT) AS overlap,
       CASE WHEN (SELECT count(*) FROM base_top) + coalesce(sz.size, 0) - coalesce(sh.overlap, 0) = 0 THEN 0.0
            ELSE coalesce(sh.overlap, 0) / ((SELECT count(*) FROM base_top) + coalesce(sz.size, 0) - coalesce(sh.overlap, 0)) END AS jaccard
FROM grid g
LEFT JOIN sizes sz ON sz.ph = g.health AND sz.pt = g.trust AND sz.pr = g.risk
LEFT JOIN shared sh ON sh.ph = g.health AND sh.pt = g.trust AND sh.pr = g.risk
