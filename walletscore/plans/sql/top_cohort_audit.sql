-- after: clean_transactions, wallet_base, scoring_base
-- Checks on the 20 best wallets.
, cohort AS (SELECT * FROM final_scores ORDER BY score DESC, wallet LIMIT 20),
m AS (SELECT min(score) AS min_score, count(*) FILTER (WHERE ever_liquidated = 1) AS liquidated, avg(repayment_ratio) AS mean_ratio FROM cohort)
SELECT min_score, liquidated, mean_ratio, min_score > 80 AS min_score_ok, liquidated = 0 AS no_liquidation_ok,
       mean_ratio > 0.98 AS ratio_ok, min_score > 80 AND liquidated = 0 AND mean_ratio > 0.98 AS all_ok
FROM m
