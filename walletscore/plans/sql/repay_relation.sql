-- after: clean_transactions
-- Relation of every leg.
SELECT file_name, key_pos, record_pos, leg, relation FROM legs
