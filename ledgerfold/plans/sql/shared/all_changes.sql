-- The key, operation and times of every raw change of the three feeds.
SELECT 'customers' AS feed, customer_id AS record_id, op_type, op_ts, source_ts FROM customer_cdc
UNION ALL SELECT 'accounts', account_id, op_type, op_ts, source_ts FROM account_cdc
UNION ALL SELECT 'transactions', transaction_id, op_type, op_ts, source_ts FROM transaction_cdc
