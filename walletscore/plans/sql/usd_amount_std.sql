-- after: clean_transactions, wallet_base
-- Per-wallet usd_amount_std.
SELECT wallet, usd_amount_std FROM wallet_base
