SELECT feed, _file_name AS file_name,
       min(_load_timestamp) AS loaded_at,
       count(*) AS row_count,
       count(*) FILTER (op_type = 'I') AS inserts,
       count(*) FILTER (op_type = 'U') AS updates,
       count(*) FILTER (op_type = 'D') AS deletes,
       row_count - inserts - updates - deletes AS other_ops,
       min(op_ts) AS first_op_ts,
       max(op_ts) AS last_op_ts,
       count(*) FILTER (_load_timestamp > op_ts + INTERVAL 48 HOURS) AS late_rows
FROM (
    SELECT 'customers' AS feed, * FROM customer_cdc
    UNION ALL BY NAME SELECT 'accounts' AS feed, * FROM account_cdc
    UNION ALL BY NAME SELECT 'transactions' AS feed, * FROM transaction_cdc
)
GROUP BY feed, _file_name
