-- after: clean_transactions, wallet_base, scoring_base
-- Every wallet with its features and scores.
SELECT * FROM final_scores
