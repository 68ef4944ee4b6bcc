-- after: clean_transactions, wallet_base, scoring_base
-- Count, mean and median of the integer scores.
SELECT count(*) AS wallets, avg(score) AS mean_score, median(CAST(score AS DOUBLE)) AS median_score FROM final_scores
