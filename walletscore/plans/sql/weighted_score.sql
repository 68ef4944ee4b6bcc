-- after: clean_transactions, wallet_base, scoring_base, scenario_base
-- Raw score before penalties under every valid weighting.
SELECT scenario, wallet, raw_before_penalties AS raw_score FROM scenario_scores
