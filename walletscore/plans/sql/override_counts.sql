-- after: clean_transactions, wallet_base
-- Wallets hit by each penalty, and by both.
SELECT count(*) FILTER (WHERE ever_liquidated = 1) AS n_liquidated,
       count(*) FILTER (WHERE repayment_ratio < 0.8) AS n_low_repayment,
       count(*) FILTER (WHERE ever_liquidated = 1 AND repayment_ratio < 0.8) AS n_both
FROM wallet_base
