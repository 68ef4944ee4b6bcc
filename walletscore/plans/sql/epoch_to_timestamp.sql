-- after: clean_transactions
-- Unit and timestamp of each accepted record.
SELECT file_name, key_pos, record_pos, unit, ts AS "timestamp" FROM timed
