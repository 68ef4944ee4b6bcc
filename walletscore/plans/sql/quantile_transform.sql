-- after: clean_transactions, wallet_base, scoring_base
-- Scaled model features before inversion.
SELECT * FROM scaled_wide
