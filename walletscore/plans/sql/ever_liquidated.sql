-- after: clean_transactions, wallet_base
-- Per-wallet ever_liquidated.
SELECT wallet, ever_liquidated FROM wallet_base
