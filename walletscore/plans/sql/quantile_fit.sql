-- after: clean_transactions, wallet_base, scoring_base
-- Exact scaler knots of each model feature.
SELECT feature, knots FROM knots
