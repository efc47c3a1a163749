SELECT * EXCLUDE (op_type, _file_name, _load_timestamp),
       op_ts AS valid_from,
       lead(op_ts) OVER (PARTITION BY customer_id ORDER BY op_ts) AS valid_to,
       valid_to IS NULL AS is_active,
       TIMESTAMP '2024-06-30 18:00:00' AS cdc_timestamp
FROM {{kept_customer_changes}}
QUALIFY op_type <> 'D'
