-- after: clean_transactions, wallet_base, scoring_base
-- Integer score of each wallet.
SELECT wallet, score FROM final_scores
