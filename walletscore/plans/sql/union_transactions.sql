-- after: clean_transactions
-- Every leg of every accepted batch, before any row is dropped.
SELECT file_name, key_pos, record_pos, leg, wallet, tx_hash, "timestamp", action_type, amountUSD, asset, relation FROM legs
