-- after: clean_transactions, wallet_base, scoring_base, scenario_base
-- Top 1000 wallets of every valid weighting.
SELECT scenario, wallet, rank, score FROM scenario_top
