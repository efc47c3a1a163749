WITH changes AS (
    SELECT feed, record_id, op_ts, min(_load_timestamp) AS loaded_at
    FROM (
        SELECT 'customers' AS feed, customer_id AS record_id, op_type, op_ts, _load_timestamp FROM customer_cdc
        UNION ALL SELECT 'accounts', account_id, op_type, op_ts, _load_timestamp FROM account_cdc
    )
    WHERE op_type IN ('I', 'U', 'D') AND record_id IS NOT NULL AND op_ts IS NOT NULL
    GROUP BY ALL
)
SELECT feed, record_id, late.op_ts, late.loaded_at,
       max(known.op_ts) AS newest_known_op_ts,
       (epoch_us(max(known.op_ts)) - epoch_us(late.op_ts)) // 1000000 AS seconds_behind
FROM changes AS late
JOIN changes AS known USING (feed, record_id)
WHERE known.loaded_at < late.loaded_at AND known.op_ts > late.op_ts
GROUP BY 1, 2, 3, 4
