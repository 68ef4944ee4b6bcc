-- after: clean_transactions, wallet_base, scoring_base
-- 50 equal-width bins from the lowest to the highest score.
, score_range AS (
    SELECT CASE WHEN min(score) = max(score) THEN min(score) - 0.5 ELSE CAST(min(score) AS DOUBLE) END AS lo,
           CASE WHEN min(score) = max(score) THEN max(score) + 0.5 ELSE CAST(max(score) AS DOUBLE) END AS hi
    FROM final_scores
),
bins AS (
    SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * ((hi - lo) / 50) AS bin_lo, lo + i * ((hi - lo) / 50) AS bin_hi
    FROM score_range, range(1, 51) r(i)
),
bin_counts AS (
    SELECT CAST(least(floor((score - lo) * 50 / (hi - lo)) + 1, 50) AS INTEGER) AS bin, count(*) AS wallets
    FROM final_scores, score_range GROUP BY 1
)
SELECT bin, bin_lo, bin_hi, coalesce(wallets, 0) AS wallets FROM bins LEFT JOIN bin_counts USING (bin) ORDER BY bin
