-- after: clean_transactions
-- Hash and raw time of each accepted record, whichever alias holds them.
SELECT file_name, key_pos, record_pos, tx_hash, time_raw FROM accepted
