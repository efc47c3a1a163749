WITH former AS (
    SELECT customer_id
    FROM customer_cdc
    WHERE op_type IN ('I', 'U', 'D') AND customer_id IS NOT NULL AND op_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY op_ts DESC, source_ts DESC, op_type = 'D' DESC) = 1
        AND op_type = 'D' AND op_ts < TIMESTAMP '2024-05-31 18:00:00'
), judged AS (
    SELECT *, EXISTS (
        FROM customer_cdc AS theirs SEMI JOIN former USING (customer_id)
        WHERE theirs.customer_id = change.customer_id
           OR change.customer_id IS NULL AND contains(change.email, '@')
              AND lower(trim(theirs.email, ' ')) = lower(trim(change.email, ' '))
              AND (change.date_of_birth IS NULL OR theirs.date_of_birth = change.date_of_birth)
    ) AS _erased
    FROM customer_cdc AS change
)
SELECT * FROM judged WHERE NOT _erased
UNION ALL BY NAME
SELECT customer_id, op_type, op_ts, source_ts, _file_name, _load_timestamp, _erased FROM judged WHERE _erased
