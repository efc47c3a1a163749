SELECT * FROM {{daily_transaction_summary_gold}}
UNION ALL BY NAME
SELECT * REPLACE (transaction_date::DATE AS transaction_date) FROM {{transaction_analytics}}
