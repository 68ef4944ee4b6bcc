-- after: clean_transactions, wallet_base
-- Per-wallet tx_freq_per_day.
SELECT wallet, tx_freq_per_day FROM wallet_base
