-- after: clean_transactions
-- Wallet spellings that differ only in case, grouped.
SELECT lower(wallet) AS wallet, count(DISTINCT wallet) AS spellings, count(*) AS "rows" FROM kept GROUP BY lower(wallet)
