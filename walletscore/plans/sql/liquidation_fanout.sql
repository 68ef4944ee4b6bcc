-- after: clean_transactions
-- Liquidator and liquidated legs of accepted liquidation records.
SELECT l.file_name, l.key_pos, l.record_pos, l.leg, l.wallet, l.action_type
FROM legs l JOIN batches b USING (file_name, key_pos)
WHERE b.action_key = 'liquidates'
