-- Checks of stored scalers: known model feature, knot count, ascending knots
-- without NULL or NaN, distinct knots, and whether the scaler covers all ten
-- model features.
WITH model(feature) AS (
    VALUES ('health_factor'), ('repayment_ratio'), ('log_net_collateral_flow'),
           ('log_account_age_days'), ('log_unique_active_days'), ('log_median_tx_gap_hours'),
           ('liquidation_count'), ('log_tx_freq_per_day'), ('log_usd_amount_std'), ('asset_diversity')
),
coverage AS (
    SELECT scaler_name, count(DISTINCT feature) = 10 AS complete
    FROM stored_knots
    WHERE feature IN (SELECT feature FROM model)
    GROUP BY scaler_name
)
SELECT
    s.scaler_name,
    s.feature,
    s.feature IN (SELECT feature FROM model) AS known,
    CAST(coalesce(len(s.knots), 0) AS INTEGER) AS knot_count,
    coalesce(
        s.knots IS NOT NULL AND len(s.knots) > 0
        AND len(list_filter(s.knots, lambda x: x IS NULL OR isnan(x))) = 0
        AND list_sort(s.knots) = s.knots,
        false) AS ordered,
    CAST(coalesce(len(list_distinct(s.knots)), 0) AS INTEGER) AS distinct_knots,
    coalesce(c.complete, false) AS complete
FROM stored_knots s
LEFT JOIN coverage c USING (scaler_name)
