-- after: clean_transactions, wallet_base
-- Per-wallet account_age_days.
SELECT wallet, account_age_days FROM wallet_base
