-- after: clean_transactions, wallet_base
-- Per-wallet unique_active_days.
SELECT wallet, unique_active_days FROM wallet_base
