WITH customer_cdc AS (
    SELECT * FROM customer_cdc WHERE op_ts >= '2024-02-01'
    UNION ALL BY NAME
    SELECT *, 'I' AS op_type, TIMESTAMP '2024-02-01' AS op_ts, TIMESTAMP '2024-02-01' AS source_ts FROM source_customers
)
SELECT * EXCLUDE (cdc_timestamp) FROM {{customer_silver}}
