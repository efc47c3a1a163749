WITH kept AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts), event_type IS NOT DISTINCT FROM 'error' AS is_delete
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, ts ORDER BY is_delete DESC, event_id DESC, event_type DESC, value DESC) = 1
)
SELECT user_id, ts AS valid_from, lead(ts) OVER (PARTITION BY user_id ORDER BY ts) AS valid_to,
       valid_to IS NULL AS is_active, event_id, event_type, value
FROM kept
QUALIFY NOT is_delete
