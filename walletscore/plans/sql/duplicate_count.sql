-- after: clean_transactions
-- Rows before and after deduplication by hash.
SELECT count(*) AS rows_before, count(DISTINCT tx_hash) AS rows_after, count(*) - count(DISTINCT tx_hash) AS duplicates FROM complete
