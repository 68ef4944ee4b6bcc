-- after: clean_transactions
-- The earliest complete leg of each tx_hash.
SELECT file_name, key_pos, record_pos, leg, wallet, tx_hash, "timestamp", action_type, amountUSD, asset, relation FROM kept
