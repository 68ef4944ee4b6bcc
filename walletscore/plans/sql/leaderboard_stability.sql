-- after: clean_transactions, wallet_base, scoring_base, scenario_base
-- Stability verdict over the two alternative weightings.
SELECT min(j) AS min_jaccard, coalesce(bool_and(j > 0.8), false) AS stable
FROM (SELECT CASE WHEN "union" = 0 THEN 0.0 ELSE intersection / "union" END AS j FROM scenario_jaccard WHERE scenario IN ('alt1', 'alt2'))
