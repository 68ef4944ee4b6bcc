-- after: clean_transactions, wallet_base, scoring_base
-- Score summary and the top-20 / bottom-20 checks in one row.
, top20 AS (SELECT * FROM final_scores ORDER BY score DESC, wallet LIMIT 20),
bottom20 AS (SELECT * FROM final_scores ORDER BY score, wallet DESC LIMIT 20),
v AS (
    SELECT (SELECT count(*) FROM final_scores) AS wallets,
           (SELECT avg(score) FROM final_scores) AS mean_score,
           (SELECT median(CAST(score AS DOUBLE)) FROM final_scores) AS median_score,
           (SELECT min(score) FROM top20) AS top_min_score,
           (SELECT count(*) FILTER (WHERE ever_liquidated = 1) FROM top20) AS top_liquidated,
           (SELECT avg(repayment_ratio) FROM top20) AS top_mean_ratio,
           (SELECT max(score) FROM bottom20) AS bottom_max_score,
           (SELECT count(*) FILTER (WHERE ever_liquidated = 1 OR repayment_ratio < 0.5) FROM bottom20) AS bottom_flagged
)
SELECT *, top_min_score > 80 AS top_min_ok, top_liquidated = 0 AS top_clean_ok, top_mean_ratio > 0.98 AS top_ratio_ok,
       bottom_max_score < 30 AS bottom_max_ok, bottom_flagged > 0 AS bottom_risk_ok
FROM v
