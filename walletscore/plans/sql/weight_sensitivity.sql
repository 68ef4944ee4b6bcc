-- after: clean_transactions, wallet_base, scoring_base
-- Jaccard of the alt1 and alt2 top 1000 with the base top 1000, and the verdict.
, fixed_sets AS (
    SELECT scenario, CAST(h AS DOUBLE) AS health, CAST(t AS DOUBLE) AS trust, CAST(r AS DOUBLE) AS risk
    FROM (VALUES ('base', '0.45', '0.35', '0.20'), ('alt1', '0.60', '0.20', '0.20'), ('alt2', '0.40', '0.40', '0.20')) v(scenario, h, t, r)
),
fixed_raw AS (
    SELECT v.scenario, s.wallet, s.ever_liquidated, s.repayment_ratio,
           s.health_score * v.health + s.trust_score * v.trust + s.risk_score * v.risk AS w
    FROM final_scores s, fixed_sets v
),
fixed_top AS (
    SELECT * FROM (
        SELECT scenario, wallet, row_number() OVER (PARTITION BY scenario ORDER BY score DESC, wallet) AS rank FROM (
            SELECT scenario, wallet,
                   CAST(round_even(least(greatest(
                       CASE WHEN repayment_ratio < 0.8 THEN (CASE WHEN ever_liquidated = 1 THEN w * 0.2 ELSE w END) * 0.5
                            ELSE (CASE WHEN ever_liquidated = 1 THEN w * 0.2 ELSE w END) END, 0.0), 1.0) * 100, 0) AS INTEGER) AS score
            FROM fixed_raw
        )
    ) WHERE rank <= 1000
),
j AS (
    SELECT a.scenario,
           (SELECT count(*) FROM fixed_top x JOIN fixed_top b ON x.wallet = b.wallet AND b.scenario = 'base' WHERE x.scenario = a.scenario) AS i,
           (SELECT count(*) FROM fixed_top WHERE scenario = 'base') + (SELECT count(*) FROM fixed_top x WHERE x.scenario = a.scenario) AS s
    FROM (VALUES ('alt1'), ('alt2')) a(scenario)
),
jac AS (SELECT scenario, CASE WHEN s - i = 0 THEN 0.0 ELSE i / (s - i) END AS jaccard FROM j)
SELECT scenario, jaccard, (SELECT bool_and(jaccard > 0.8) FROM jac) AS stable FROM jac
