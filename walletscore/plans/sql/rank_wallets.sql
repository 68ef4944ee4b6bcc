-- after: clean_transactions, wallet_base, scoring_base
-- All wallets ranked best first; ties by wallet id.
SELECT row_number() OVER (ORDER BY score DESC, wallet) AS rank, wallet, score FROM final_scores ORDER BY rank
