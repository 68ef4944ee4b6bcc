-- Shared steps for weighting scenarios: the valid stored weightings, every
-- wallet's score under each, and each scenario's top 1000.
-- Continues the WITH list of clean_transactions, wallet_base and scoring_base.
,
valid_sets AS (
    SELECT * FROM weight_sets
    WHERE health IS NOT NULL AND trust IS NOT NULL AND risk IS NOT NULL
      AND isfinite(health) AND isfinite(trust) AND isfinite(risk)
      AND abs(health + trust + risk - 1) <= 1e-6
),
scenario_raw AS (
    SELECT v.scenario, s.wallet, s.ever_liquidated, s.repayment_ratio,
           s.health_score * v.health + s.trust_score * v.trust + s.risk_score * v.risk AS w
    FROM final_scores s, valid_sets v
),
scenario_scores AS (
    SELECT scenario, wallet, w AS raw_before_penalties,
           CAST(round_even(least(greatest(
               CASE WHEN repayment_ratio < 0.8 THEN (CASE WHEN ever_liquidated = 1 THEN w * 0.2 ELSE w END) * 0.5
                    ELSE (CASE WHEN ever_liquidated = 1 THEN w * 0.2 ELSE w END) END, 0.0), 1.0) * 100, 0) AS INTEGER) AS score
    FROM scenario_raw
),
scenario_top AS (
    SELECT scenario, wallet, rank, score FROM (
        SELECT scenario, wallet, score, row_number() OVER (PARTITION BY scenario ORDER BY score DESC, wallet) AS rank
        FROM scenario_scores
    ) WHERE rank <= 1000
),
scenario_sizes AS (SELECT scenario, count(*) AS size FROM scenario_top GROUP BY scenario),
scenario_shared AS (
    SELECT t.scenario, count(*) AS shared
    FROM scenario_top t JOIN (SELECT wallet FROM scenario_top WHERE scenario = 'base') b USING (wallet)
    GROUP BY t.scenario
),
scenario_jaccard AS (
    SELECT v.scenario,
           CAST(coalesce(i.shared, 0) AS BIGINT) AS intersection,
           CAST(coalesce((SELECT size FROM scenario_sizes WHERE scenario = 'base'), 0) + coalesce(s.size, 0) - coalesce(i.shared, 0) AS BIGINT) AS "union"
    FROM valid_sets v LEFT JOIN scenario_sizes s USING (scenario) LEFT JOIN scenario_shared i USING (scenario)
    WHERE v.scenario <> 'base'
)
