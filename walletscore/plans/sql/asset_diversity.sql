-- after: clean_transactions, wallet_base
-- Per-wallet asset_diversity.
SELECT wallet, asset_diversity FROM wallet_base
