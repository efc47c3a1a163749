SELECT 'customer_silver' AS dataset, customer_id AS record_id, op_ts, source_ts, email, valid_to, NULL AS money
FROM {{customer_silver}}
UNION ALL SELECT 'account_silver', account_id, op_ts, source_ts, NULL, NULL, balance FROM {{account_silver}}
UNION ALL SELECT 'transaction_silver', transaction_id, op_ts, source_ts, NULL, NULL, amount FROM {{transaction_silver}}
