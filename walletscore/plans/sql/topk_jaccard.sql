-- after: clean_transactions, wallet_base, scoring_base, scenario_base
-- Overlap of each scenario's top 1000 with the base top 1000.
SELECT scenario, intersection, "union", CASE WHEN "union" = 0 THEN 0.0 ELSE intersection / "union" END AS jaccard
FROM scenario_jaccard
