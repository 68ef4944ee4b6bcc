-- after: clean_transactions
-- Batches rejected whole, with the reason.
SELECT file_name, key_pos, action_key, reason FROM batches WHERE reason IS NOT NULL
