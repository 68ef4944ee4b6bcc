-- after: clean_transactions, wallet_base, scoring_base
-- Checks on the 20 worst wallets.
, cohort AS (SELECT * FROM final_scores ORDER BY score, wallet DESC LIMIT 20),
m AS (SELECT max(score) AS max_score, count(*) FILTER (WHERE ever_liquidated = 1) AS liquidated,
             count(*) FILTER (WHERE repayment_ratio < 0.5) AS low_ratio,
             count(*) FILTER (WHERE ever_liquidated = 1 OR repayment_ratio < 0.5) AS flagged FROM cohort)
SELECT max_score, liquidated, low_ratio, flagged, max_score < 30 AS max_score_ok, flagged > 0 AS risk_found_ok,
       max_score < 30 AND flagged > 0 AS all_ok
FROM m
