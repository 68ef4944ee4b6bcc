-- Shared steps from dump files and landed records to clean transactions.
-- Query files that start with "-- after: clean_transactions" continue this
-- WITH list with their own steps and final SELECT.
WITH
dump_docs AS (
    SELECT file_name, CAST(body AS JSON) AS doc
    FROM dump_files
    WHERE suffix(file_name, '.json') AND coalesce(CASE WHEN json_valid(body) THEN json_type(CAST(body AS JSON)) END = 'OBJECT', false)
),
dump_members AS (
    SELECT d.file_name,
           CAST(row_number() OVER (PARTITION BY d.file_name ORDER BY m.id) - 1 AS INTEGER) AS key_pos,
           m.key AS action_key, m.value AS list, m.type AS list_type
    FROM dump_docs d, json_each(d.doc) m
),
dump_records AS (
    SELECT m.file_name, m.key_pos, m.action_key, CAST(r.key AS INTEGER) AS record_pos, r.value AS rec
    FROM dump_members m, json_each(m.list) r
    WHERE m.list_type = 'ARRAY'
),
landed_records AS (
    SELECT file_name, key_pos, action_key, record_pos,
           CASE WHEN json_valid(record) THEN CAST(record AS JSON) END AS rec
    FROM (
        SELECT *, row_number() OVER (PARTITION BY file_name, key_pos, record_pos) AS copy
        FROM tx_records
        WHERE suffix(file_name, '.json')
    )
    WHERE copy = 1
),
all_records AS (
    SELECT * FROM dump_records
    UNION ALL
    SELECT * FROM landed_records
),
members AS (
    SELECT file_name, key_pos, action_key, record_pos,
           json_extract(rec, '$.asset') AS asset_j,
           json_extract(rec, '$.liquidator') IS NOT NULL AS has_liquidator,
           json_extract(rec, '$.user') IS NOT NULL AS has_user,
           json_extract(rec, '$.account') IS NOT NULL AS has_account,
           json_extract(rec, '$.hash') AS hash_j,
           json_extract(rec, '$.transactionHash') AS transaction_hash_j,
           json_extract(rec, '$.tx_hash') AS tx_hash_j,
           CASE WHEN json_type(json_extract(rec, '$.timestamp')) <> 'NULL' THEN json_extract(rec, '$.timestamp')
                WHEN json_type(json_extract(rec, '$.blockTimestamp')) <> 'NULL' THEN json_extract(rec, '$.blockTimestamp')
           END AS time_j,
           json_extract(rec, '$.amountUSD') AS amount_j,
           json_extract(rec, '$.account.id') AS account_id_j,
           json_extract(rec, '$.liquidator.id') AS liquidator_id_j,
           json_extract(rec, '$.user.id') AS user_id_j,
           json_extract(rec, '$.payer') AS payer_j,
           json_extract(rec, '$.wallet') AS wallet_j
    FROM all_records
),
texts AS (
    SELECT *,
           -- JSON value as text: a string's content, NULL for null, otherwise JSON text.
           CASE json_type(hash_j) WHEN 'VARCHAR' THEN json_extract_string(hash_j, '$') WHEN 'NULL' THEN NULL ELSE CAST(hash_j AS VARCHAR) END AS t_hash,
           CASE json_type(transaction_hash_j) WHEN 'VARCHAR' THEN json_extract_string(transaction_hash_j, '$') WHEN 'NULL' THEN NULL ELSE CAST(transaction_hash_j AS VARCHAR) END AS t_transaction_hash,
           CASE json_type(tx_hash_j) WHEN 'VARCHAR' THEN json_extract_string(tx_hash_j, '$') WHEN 'NULL' THEN NULL ELSE CAST(tx_hash_j AS VARCHAR) END AS t_tx_hash,
           CASE json_type(time_j) WHEN 'VARCHAR' THEN json_extract_string(time_j, '$') WHEN 'NULL' THEN NULL ELSE CAST(time_j AS VARCHAR) END AS time_raw,
           CASE json_type(amount_j) WHEN 'VARCHAR' THEN json_extract_string(amount_j, '$') WHEN 'NULL' THEN NULL ELSE CAST(amount_j AS VARCHAR) END AS amount_raw,
           CASE json_type(account_id_j) WHEN 'VARCHAR' THEN json_extract_string(account_id_j, '$') WHEN 'NULL' THEN NULL ELSE CAST(account_id_j AS VARCHAR) END AS account_wallet,
           CASE json_type(liquidator_id_j) WHEN 'VARCHAR' THEN json_extract_string(liquidator_id_j, '$') WHEN 'NULL' THEN NULL ELSE CAST(liquidator_id_j AS VARCHAR) END AS liquidator_wallet,
           CASE json_type(user_id_j) WHEN 'VARCHAR' THEN json_extract_string(user_id_j, '$') WHEN 'NULL' THEN NULL ELSE CAST(user_id_j AS VARCHAR) END AS user_wallet,
           CASE WHEN json_type(wallet_j) = 'VARCHAR' THEN json_extract_string(wallet_j, '$') END AS own_wallet,
           json_type(payer_j) = 'VARCHAR' AS payer_is_string,
           CASE WHEN json_type(payer_j) = 'VARCHAR' THEN json_extract_string(payer_j, '$') END AS payer,
           CASE json_type(asset_j)
               WHEN 'OBJECT' THEN CASE json_type(json_extract(asset_j, '$.symbol'))
                                      WHEN 'VARCHAR' THEN json_extract_string(asset_j, '$.symbol')
                                      WHEN 'NULL' THEN NULL
                                      ELSE CAST(json_extract(asset_j, '$.symbol') AS VARCHAR) END
               WHEN 'VARCHAR' THEN json_extract_string(asset_j, '$')
               WHEN 'NULL' THEN NULL
               ELSE CAST(asset_j AS VARCHAR)
           END AS asset
    FROM members
),
fields AS (
    SELECT *,
           asset_j IS NOT NULL AS has_asset,
           coalesce(t_hash, t_transaction_hash, t_tx_hash) AS tx_hash,
           -- Plain decimal numbers only; NaN, inf, '1d', dates and overflow give NULL.
           CASE WHEN json_type(time_j) NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN')
                 AND regexp_full_match(time_raw, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                 AND isfinite(TRY_CAST(trim(time_raw) AS DOUBLE))
                THEN TRY_CAST(trim(time_raw) AS DOUBLE) END AS epoch,
           CASE WHEN json_type(amount_j) NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN')
                 AND regexp_full_match(amount_raw, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                 AND isfinite(TRY_CAST(trim(amount_raw) AS DOUBLE))
                THEN TRY_CAST(trim(amount_raw) AS DOUBLE) END AS amount_usd
    FROM texts
),
batches AS (
    SELECT file_name, key_pos, action_key,
           bool_or(has_asset) AS any_asset, bool_or(has_liquidator) AS any_liquidator,
           bool_or(has_user) AS any_user, bool_or(has_account) AS any_account,
           max(epoch) AS max_epoch,
           CASE WHEN action_key = 'liquidates' AND NOT bool_or(has_liquidator) AND NOT bool_or(has_user) THEN 'no_party'
                WHEN NOT bool_or(has_asset) THEN 'no_asset' END AS reason
    FROM fields
    GROUP BY file_name, key_pos, action_key
),
accepted AS (
    SELECT f.*, b.any_liquidator, b.any_user, b.any_account,
           CASE WHEN b.max_epoch > 1e12 THEN 'ms' ELSE 's' END AS unit
    FROM fields f JOIN batches b USING (file_name, key_pos, action_key)
    WHERE b.reason IS NULL
),
timed AS (
    SELECT *,
           CASE WHEN epoch * (CASE unit WHEN 'ms' THEN 1e3 ELSE 1e6 END) >= -9223286400000000
                 AND epoch * (CASE unit WHEN 'ms' THEN 1e3 ELSE 1e6 END) < 9223372800000000
                THEN make_timestamp(CAST(trunc(epoch * (CASE unit WHEN 'ms' THEN 1e3 ELSE 1e6 END)) AS BIGINT)) END AS ts
    FROM accepted
),
legs AS (
    SELECT file_name, key_pos, record_pos, 0 AS leg,
           CASE WHEN any_account THEN account_wallet ELSE own_wallet END AS wallet,
           tx_hash, ts AS "timestamp", regexp_replace(action_key, 's+$', '') AS action_type,
           amount_usd AS amountUSD, asset,
           CASE WHEN action_key = 'repays' THEN
                CASE WHEN payer_is_string AND payer = (CASE WHEN any_account THEN account_wallet ELSE own_wallet END)
                     THEN 'self_pay' ELSE 'third_party_pay' END
                ELSE 'none' END AS relation
    FROM timed WHERE action_key <> 'liquidates'
    UNION ALL
    SELECT file_name, key_pos, record_pos, 0, liquidator_wallet, tx_hash, ts, 'liquidator_action', amount_usd, asset, 'none'
    FROM timed WHERE action_key = 'liquidates' AND any_liquidator
    UNION ALL
    SELECT file_name, key_pos, record_pos, 1, user_wallet, tx_hash, ts, 'liquidated_event', amount_usd, asset, 'none'
    FROM timed WHERE action_key = 'liquidates' AND any_user
),
complete AS (
    SELECT * FROM legs
    WHERE wallet IS NOT NULL AND tx_hash IS NOT NULL AND "timestamp" IS NOT NULL AND amountUSD IS NOT NULL AND asset IS NOT NULL
),
kept AS (
    SELECT * EXCLUDE (pick) FROM (
        SELECT *, row_number() OVER (PARTITION BY tx_hash ORDER BY "timestamp", file_name, key_pos, leg, record_pos) AS pick
        FROM complete
    ) WHERE pick = 1
),
transactions AS (
    SELECT lower(wallet) AS wallet, tx_hash, "timestamp", action_type, amountUSD, asset, relation FROM kept
)
