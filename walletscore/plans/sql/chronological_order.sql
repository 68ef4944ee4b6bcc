-- after: clean_transactions
-- Clean transactions in time order, then hash order.
SELECT * FROM transactions ORDER BY "timestamp", tx_hash
