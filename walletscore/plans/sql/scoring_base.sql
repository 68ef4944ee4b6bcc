-- Shared scoring steps over the wallet features: exact knots, the uniform
-- quantile transform, oriented features, components and base-weight scores.
-- Continues the WITH list of clean_transactions and wallet_base.
,
knot_count AS (
    SELECT count(*) AS n, least(greatest(2, least(100, count(*) // 10)), count(*)) AS m FROM wallet_features
),
model_long AS (
    UNPIVOT (
        SELECT wallet, health_factor, repayment_ratio, log_net_collateral_flow, log_account_age_days,
               log_unique_active_days, log_median_tx_gap_hours, CAST(liquidation_count AS DOUBLE) AS liquidation_count,
               log_tx_freq_per_day, log_usd_amount_std, CAST(asset_diversity AS DOUBLE) AS asset_diversity
        FROM wallet_features
    )
    ON health_factor, repayment_ratio, log_net_collateral_flow, log_account_age_days, log_unique_active_days,
       log_median_tx_gap_hours, liquidation_count, log_tx_freq_per_day, log_usd_amount_std, asset_diversity
    INTO NAME feature VALUE x
),
sorted_features AS (
    SELECT feature, list_sort(list(x)) AS l FROM model_long GROUP BY feature
),
-- Knot j at position j (n - 1) / (m - 1): whole rank lo and fraction rem / (m - 1).
knot_points AS (
    SELECT s.feature, s.l, k.m, j.j,
           CASE WHEN k.m = 1 THEN 0 ELSE (j.j * (k.n - 1)) // (k.m - 1) END AS lo,
           CASE WHEN k.m = 1 THEN 0 ELSE (j.j * (k.n - 1)) % (k.m - 1) END AS rem
    FROM sorted_features s, knot_count k, range(0, 100) j(j)
    WHERE j.j < k.m
),
knots AS (
    SELECT feature,
           list(CASE WHEN rem = 0 THEN l[lo + 1] ELSE l[lo + 1] + (rem / (m - 1)) * (l[lo + 2] - l[lo + 1]) END ORDER BY j) AS knots
    FROM knot_points GROUP BY feature
),
scaled_parts AS (
    SELECT m.wallet, m.feature, m.x, k.knots AS q,
           len(list_filter(k.knots, lambda v: v < m.x)) AS lt,
           len(list_filter(k.knots, lambda v: v <= m.x)) AS le
    FROM model_long m JOIN knots k USING (feature)
),
scaled_long AS (
    SELECT wallet, feature,
           CASE WHEN x <= q[1] THEN 0.0
                WHEN x >= q[len(q)] THEN 1.0
                WHEN le > lt THEN (lt + le - 1) / (2.0 * (len(q) - 1))
                ELSE (lt - 1 + (x - q[lt]) / (q[lt + 1] - q[lt])) / (len(q) - 1) END AS s
    FROM scaled_parts
),
scaled_wide AS (
    SELECT wallet,
           first(s) FILTER (WHERE feature = 'health_factor') AS health_factor_scaled,
           first(s) FILTER (WHERE feature = 'repayment_ratio') AS repayment_ratio_scaled,
           first(s) FILTER (WHERE feature = 'log_net_collateral_flow') AS log_net_collateral_flow_scaled,
           first(s) FILTER (WHERE feature = 'log_account_age_days') AS log_account_age_days_scaled,
           first(s) FILTER (WHERE feature = 'log_unique_active_days') AS log_unique_active_days_scaled,
           first(s) FILTER (WHERE feature = 'log_median_tx_gap_hours') AS log_median_tx_gap_hours_scaled,
           first(s) FILTER (WHERE feature = 'liquidation_count') AS liquidation_count_scaled,
           first(s) FILTER (WHERE feature = 'log_tx_freq_per_day') AS log_tx_freq_per_day_scaled,
           first(s) FILTER (WHERE feature = 'log_usd_amount_std') AS log_usd_amount_std_scaled,
           first(s) FILTER (WHERE feature = 'asset_diversity') AS asset_diversity_scaled
    FROM scaled_long GROUP BY wallet
),
oriented AS (
    SELECT wallet, health_factor_scaled, repayment_ratio_scaled, log_net_collateral_flow_scaled,
           log_account_age_days_scaled, log_unique_active_days_scaled, log_median_tx_gap_hours_scaled,
           1 - liquidation_count_scaled AS liquidation_count_scaled,
           1 - log_tx_freq_per_day_scaled AS log_tx_freq_per_day_scaled,
           1 - log_usd_amount_std_scaled AS log_usd_amount_std_scaled,
           asset_diversity_scaled
    FROM scaled_wide
),
components AS (
    SELECT wallet,
           (health_factor_scaled + repayment_ratio_scaled + log_net_collateral_flow_scaled) / 3.0 AS health_score,
           (log_account_age_days_scaled + log_unique_active_days_scaled + log_median_tx_gap_hours_scaled) / 3.0 AS trust_score,
           (liquidation_count_scaled + log_tx_freq_per_day_scaled + log_usd_amount_std_scaled + asset_diversity_scaled) / 4.0 AS risk_score
    FROM oriented
),
scored AS (
    SELECT f.*, c.health_score, c.trust_score, c.risk_score,
           c.health_score * 0.45 + c.trust_score * 0.35 + c.risk_score * 0.2 AS weighted
    FROM wallet_features f JOIN components c USING (wallet)
),
penalised AS (
    SELECT *,
           CASE WHEN ever_liquidated = 1 THEN weighted * 0.2 ELSE weighted END AS after_liquidation
    FROM scored
),
wallet_scores AS (
    SELECT * EXCLUDE (weighted, after_liquidation),
           CASE WHEN repayment_ratio < 0.8 THEN after_liquidation * 0.5 ELSE after_liquidation END AS raw_score
    FROM penalised
),
final_scores AS (
    SELECT *, CAST(round_even(least(greatest(raw_score, 0.0), 1.0) * 100, 0) AS INTEGER) AS score FROM wallet_scores
)
