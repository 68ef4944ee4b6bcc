-- after: clean_transactions
-- Epoch and USD amount of each accepted record as numbers.
SELECT file_name, key_pos, record_pos, epoch, amount_usd FROM accepted
