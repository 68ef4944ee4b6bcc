-- after: clean_transactions, wallet_base
-- Per-wallet USD sums of the four core actions.
SELECT wallet, raw_deposits_usd, raw_borrows_usd, repays_usd, withdraws_usd FROM wallet_base
