-- after: clean_transactions, wallet_base
-- Per-wallet tx_count.
SELECT wallet, tx_count FROM wallet_base
