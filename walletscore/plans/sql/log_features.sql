-- after: clean_transactions, wallet_base
-- Five log-transformed activity features before capping.
SELECT wallet, log_usd_amount_std, log_account_age_days, log_unique_active_days, log_median_tx_gap_hours, log_tx_freq_per_day FROM wallet_logs
