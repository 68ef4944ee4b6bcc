-- after: clean_transactions, wallet_base, scoring_base
-- Scaled model features with the higher-is-worse ones flipped.
SELECT * FROM oriented
