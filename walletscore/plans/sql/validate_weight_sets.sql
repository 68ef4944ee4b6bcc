-- Validity of each stored weighting: all three weights present and finite,
-- summing to 1 within 1e-6; the first failing rule names the reason.
SELECT
    scenario,
    (health IS NOT NULL AND trust IS NOT NULL AND risk IS NOT NULL
     AND isfinite(health) AND isfinite(trust) AND isfinite(risk)
     AND abs(health + trust + risk - 1) <= 1e-6) AS valid,
    CASE
        WHEN health IS NULL OR trust IS NULL OR risk IS NULL THEN 'missing'
        WHEN NOT (isfinite(health) AND isfinite(trust) AND isfinite(risk)) THEN 'not_finite'
        WHEN NOT abs(health + trust + risk - 1) <= 1e-6 THEN 'bad_sum'
    END AS reason,
    health + trust + risk AS total
FROM weight_sets
