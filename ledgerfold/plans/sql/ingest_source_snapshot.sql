SELECT *, 'I' AS op_type, TIMESTAMP '2024-02-01' AS op_ts, TIMESTAMP '2024-02-01' AS source_ts
FROM (
    SELECT 'customers' AS feed, customer_id AS record_id, * FROM source_customers
    UNION ALL BY NAME SELECT 'accounts' AS feed, account_id AS record_id, * FROM source_accounts
    UNION ALL BY NAME SELECT 'transactions' AS feed, transaction_id AS record_id, * FROM source_transactions
)
