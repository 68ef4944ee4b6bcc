-- after: clean_transactions, wallet_base
-- Mean, sample std and bias-adjusted skew of every feature, rounded half to even.
, long AS (
    UNPIVOT (
        SELECT raw_deposits_usd, raw_borrows_usd, repayment_ratio, net_collateral_flow, health_factor,
               CAST(liquidation_count AS DOUBLE) AS liquidation_count, CAST(ever_liquidated AS DOUBLE) AS ever_liquidated,
               CAST(account_age_days AS DOUBLE) AS account_age_days, CAST(unique_active_days AS DOUBLE) AS unique_active_days,
               CAST(tx_count AS DOUBLE) AS tx_count, CAST(asset_diversity AS DOUBLE) AS asset_diversity,
               usd_amount_std, median_tx_gap_hours, tx_freq_per_day, log_net_collateral_flow, log_usd_amount_std,
               log_account_age_days, log_unique_active_days, log_median_tx_gap_hours, log_tx_freq_per_day
        FROM wallet_features
    )
    ON COLUMNS(*) INTO NAME feature VALUE x
),
means AS (
    SELECT feature, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) = max(x) AS const
    FROM long GROUP BY feature
),
moments AS (
    SELECT l.feature, sum(power(l.x - m.mean, 2)) AS s2, sum(power(l.x - m.mean, 3)) AS s3
    FROM long l JOIN means m USING (feature) GROUP BY l.feature
)
SELECT feature,
       round_even(mean, 4) AS mean,
       round_even(CASE WHEN n < 2 THEN NULL ELSE std END, 4) AS std,
       round_even(CASE WHEN n < 3 THEN NULL WHEN const THEN 0.0
                       ELSE (s3 / n) / pow(s2 / n, 1.5) * sqrt(n * (n - 1)) / (n - 2) END, 4) AS skew
FROM means JOIN moments USING (feature)
