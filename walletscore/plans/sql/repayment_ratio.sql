-- after: clean_transactions, wallet_base
-- Per-wallet repayment_ratio.
SELECT wallet, repayment_ratio FROM wallet_base
