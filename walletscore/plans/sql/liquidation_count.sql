-- after: clean_transactions, wallet_base
-- Per-wallet liquidation_count.
SELECT wallet, liquidation_count FROM wallet_base
