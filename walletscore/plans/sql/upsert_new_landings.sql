-- after: clean_transactions
-- Merging landings one by one ends at the full reload of every file.
SELECT * FROM transactions
