-- after: clean_transactions, wallet_base
-- Per-wallet net flow per borrowed USD, unclipped.
SELECT wallet, health_factor FROM wallet_base
