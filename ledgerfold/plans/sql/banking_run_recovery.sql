WITH landed AS (
    SELECT * FROM {{customer_bronze_raw}}
    UNION ALL BY NAME
    SELECT * REPLACE (
        make_timestamp(epoch_us(created_date)) AS created_date,
        make_timestamp(epoch_us(updated_date)) AS updated_date,
        make_timestamp(epoch_us(op_ts)) AS op_ts,
        make_timestamp(epoch_us(source_ts)) AS source_ts,
        'backfill-' || _file_name AS _file_name,
        NULL AS _load_timestamp)
    FROM customer_backfill
), bad AS (
    SELECT _file_name
    FROM landed
    WHERE op_type IN ('I', 'U', 'D') AND contains(email, '@')
      AND (op_ts IS NULL OR op_type <> 'D' AND customer_id IS NOT NULL
           AND DATE '2024-06-30' - date_of_birth BETWEEN 0 AND 6569)
), customer_cdc AS (FROM landed ANTI JOIN bad USING (_file_name)),
   account_cdc AS {{account_bronze_raw}}
SELECT * FROM {{customer_summary_gold}}
