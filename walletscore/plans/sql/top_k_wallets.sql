-- after: clean_transactions, wallet_base, scoring_base
-- The 1000 best wallets.
SELECT * FROM (SELECT row_number() OVER (ORDER BY score DESC, wallet) AS rank, wallet, score FROM final_scores) WHERE rank <= 1000 ORDER BY rank
