-- after: clean_transactions, wallet_base
-- Seconds since the same wallet's previous transaction.
SELECT wallet, tx_hash, gap_seconds FROM gaps
