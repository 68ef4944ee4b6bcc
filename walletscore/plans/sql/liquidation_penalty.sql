-- after: clean_transactions, wallet_base, scoring_base
-- Base-weight raw score after the liquidation penalty.
SELECT wallet, after_liquidation AS raw_score FROM penalised
