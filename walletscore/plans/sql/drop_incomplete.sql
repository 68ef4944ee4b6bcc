-- after: clean_transactions
-- Legs with wallet, hash, time, amount and asset all present.
SELECT file_name, key_pos, record_pos, leg, wallet, tx_hash, "timestamp", action_type, amountUSD, asset, relation FROM complete
