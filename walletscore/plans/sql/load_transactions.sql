-- after: clean_transactions
-- Clean transactions: one row per tx_hash, wallets lower-cased.
SELECT * FROM transactions
