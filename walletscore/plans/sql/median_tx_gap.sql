-- after: clean_transactions, wallet_base
-- Per-wallet median_tx_gap_hours.
SELECT wallet, median_tx_gap_hours FROM wallet_base
