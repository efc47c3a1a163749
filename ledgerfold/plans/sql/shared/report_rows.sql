-- Every row of the three reports: its key, its count and amount, and all its columns as text.
SELECT 'customer_summary_gold' AS report, customer_id, NULL::DATE AS transaction_date, NULL::VARCHAR AS account_type,
       NULL::VARCHAR AS transaction_type, total_accounts AS count, total_balance AS amount, to_json(line) AS content
FROM {{customer_summary_gold}} AS line
UNION ALL
SELECT 'daily_transaction_summary_gold', NULL, transaction_date, account_type, transaction_type,
       transaction_count, total_amount, to_json(line)
FROM {{daily_transaction_summary_gold}} AS line
UNION ALL
SELECT 'customer_behavior_gold', customer_id, NULL, NULL, NULL,
       total_transactions, total_transaction_amount, to_json(line)
FROM {{customer_behavior_gold}} AS line
