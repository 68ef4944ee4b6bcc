-- after: clean_transactions, wallet_base, scoring_base
-- Base-weight raw score after both penalties.
SELECT wallet, raw_score FROM wallet_scores
