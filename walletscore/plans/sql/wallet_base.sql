-- Shared per-wallet steps over clean transactions: base features (USD sums
-- with error compensation), log transforms before capping, 99th-percentile caps and the final features.
-- Continues the WITH list of clean_transactions.
,
gaps AS (
    SELECT wallet, tx_hash,
           (epoch_us("timestamp") - lag(epoch_us("timestamp")) OVER (PARTITION BY wallet ORDER BY "timestamp", tx_hash)) / 1e6 AS gap_seconds
    FROM transactions
),
wallet_gaps AS (
    SELECT wallet, coalesce(list_sort(list(gap_seconds / 3600.0) FILTER (WHERE gap_seconds IS NOT NULL)), []) AS g
    FROM gaps GROUP BY wallet
),
wallet_sums AS (
    SELECT wallet,
           count(*) AS tx_count,
           coalesce(fsum(amountUSD) FILTER (WHERE action_type = 'deposit'), 0.0) AS raw_deposits_usd,
           coalesce(fsum(amountUSD) FILTER (WHERE action_type = 'borrow'), 0.0) AS raw_borrows_usd,
           coalesce(fsum(amountUSD) FILTER (WHERE action_type = 'repay'), 0.0) AS repays_usd,
           coalesce(fsum(amountUSD) FILTER (WHERE action_type = 'withdraw'), 0.0) AS withdraws_usd,
           count(*) FILTER (WHERE action_type = 'liquidated_event') AS liquidation_count,
           CAST(floor((epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 86400000000.0) AS BIGINT) AS account_age_days,
           count(DISTINCT floor(epoch_us("timestamp") / 86400000000.0)) AS unique_active_days,
           count(DISTINCT asset) AS asset_diversity,
           coalesce(stddev_samp(amountUSD), 0.0) AS usd_amount_std
    FROM transactions GROUP BY wallet
),
wallet_base AS (
    SELECT s.*,
           CASE WHEN raw_borrows_usd < 1e-9 THEN 1.0 ELSE least(repays_usd / (raw_borrows_usd + 1e-9), 1.0) END AS repayment_ratio,
           raw_deposits_usd - withdraws_usd AS net_collateral_flow,
           (raw_deposits_usd - withdraws_usd) / (raw_borrows_usd + 1e-9) AS health_factor,
           CAST(liquidation_count > 0 AS BIGINT) AS ever_liquidated,
           CASE WHEN len(g.g) = 0 THEN 0.0
                ELSE (g.g[(len(g.g) - 1) // 2 + 1] + g.g[len(g.g) // 2 + 1]) / 2 END AS median_tx_gap_hours,
           tx_count / greatest(unique_active_days, 1) AS tx_freq_per_day
    FROM wallet_sums s JOIN wallet_gaps g USING (wallet)
),
-- ln(1 + x) for x >= 0, accurate for tiny x where 1 + x would round.
logs_in AS (
    SELECT *,
           net_collateral_flow + (-(min(net_collateral_flow) OVER ()) + 1e-9) AS x_flow,
           usd_amount_std + 1e-9 AS x_std, account_age_days + 1e-9 AS x_age, unique_active_days + 1e-9 AS x_days,
           median_tx_gap_hours + 1e-9 AS x_gap, tx_freq_per_day + 1e-9 AS x_freq
    FROM wallet_base
),
wallet_logs AS (
    SELECT *,
           CASE WHEN x_flow < 1e-4 THEN x_flow - x_flow * x_flow / 2 + x_flow * x_flow * x_flow / 3 ELSE ln(1 + x_flow) END AS log_net_collateral_flow,
           CASE WHEN x_std < 1e-4 THEN x_std - x_std * x_std / 2 + x_std * x_std * x_std / 3 ELSE ln(1 + x_std) END AS log_usd_amount_std,
           CASE WHEN x_age < 1e-4 THEN x_age - x_age * x_age / 2 + x_age * x_age * x_age / 3 ELSE ln(1 + x_age) END AS log_account_age_days,
           CASE WHEN x_days < 1e-4 THEN x_days - x_days * x_days / 2 + x_days * x_days * x_days / 3 ELSE ln(1 + x_days) END AS log_unique_active_days,
           CASE WHEN x_gap < 1e-4 THEN x_gap - x_gap * x_gap / 2 + x_gap * x_gap * x_gap / 3 ELSE ln(1 + x_gap) END AS log_median_tx_gap_hours,
           CASE WHEN x_freq < 1e-4 THEN x_freq - x_freq * x_freq / 2 + x_freq * x_freq * x_freq / 3 ELSE ln(1 + x_freq) END AS log_tx_freq_per_day
    FROM logs_in
),
-- Linear 99th percentile: position 99 (n - 1) / 100, split exactly into rank and fraction.
cap_lists AS (
    SELECT count(*) AS n,
           list_sort(list(log_net_collateral_flow)) AS l1, list_sort(list(log_usd_amount_std)) AS l2,
           list_sort(list(log_account_age_days)) AS l3, list_sort(list(log_unique_active_days)) AS l4,
           list_sort(list(log_median_tx_gap_hours)) AS l5, list_sort(list(log_tx_freq_per_day)) AS l6
    FROM wallet_logs
),
cap_pos AS (
    SELECT *, (99 * (n - 1)) // 100 AS lo, ((99 * (n - 1)) % 100) / 100.0 AS f,
           CASE WHEN (99 * (n - 1)) % 100 = 0 THEN 0 ELSE 1 END AS up
    FROM cap_lists
),
caps AS (
    SELECT l1[lo + 1] + f * (l1[lo + 1 + up] - l1[lo + 1]) AS c1, l2[lo + 1] + f * (l2[lo + 1 + up] - l2[lo + 1]) AS c2,
           l3[lo + 1] + f * (l3[lo + 1 + up] - l3[lo + 1]) AS c3, l4[lo + 1] + f * (l4[lo + 1 + up] - l4[lo + 1]) AS c4,
           l5[lo + 1] + f * (l5[lo + 1 + up] - l5[lo + 1]) AS c5, l6[lo + 1] + f * (l6[lo + 1 + up] - l6[lo + 1]) AS c6
    FROM cap_pos
),
wallet_features AS (
    SELECT w.wallet, raw_deposits_usd, raw_borrows_usd, repayment_ratio, net_collateral_flow, health_factor,
           liquidation_count, ever_liquidated, account_age_days, unique_active_days, tx_count, asset_diversity,
           usd_amount_std, median_tx_gap_hours, tx_freq_per_day,
           least(log_net_collateral_flow, c1) AS log_net_collateral_flow, least(log_usd_amount_std, c2) AS log_usd_amount_std,
           least(log_account_age_days, c3) AS log_account_age_days, least(log_unique_active_days, c4) AS log_unique_active_days,
           least(log_median_tx_gap_hours, c5) AS log_median_tx_gap_hours, least(log_tx_freq_per_day, c6) AS log_tx_freq_per_day
    FROM wallet_logs w, caps
)
