-- after: clean_transactions
-- Legs dropped as incomplete, and which values each one lacks.
SELECT file_name, key_pos, action_key, record_pos, leg,
       wallet IS NULL AS no_wallet, tx_hash IS NULL AS no_hash, "timestamp" IS NULL AS no_time,
       amountUSD IS NULL AS no_amount, asset IS NULL AS no_asset
FROM legs JOIN batches USING (file_name, key_pos)
WHERE wallet IS NULL OR tx_hash IS NULL OR "timestamp" IS NULL OR amountUSD IS NULL OR asset IS NULL
