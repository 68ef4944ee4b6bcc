-- after: clean_transactions, wallet_base, scoring_base
-- Health, trust and risk component scores.
SELECT * FROM components
