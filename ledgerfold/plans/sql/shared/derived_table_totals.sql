-- The size and money total of the ten derived tables.
SELECT 'customer_bronze_clean' AS dataset, count(*) AS row_count, NULL AS money_total FROM {{customer_bronze_clean}}
UNION ALL SELECT 'account_bronze_clean', count(*), sum(balance) FROM {{account_bronze_clean}}
UNION ALL SELECT 'transaction_bronze_clean', count(*), sum(amount) FROM {{transaction_bronze_clean}}
UNION ALL SELECT 'customer_silver', count(*), NULL FROM {{customer_silver}}
UNION ALL SELECT 'account_silver', count(*), sum(balance) FROM {{account_silver}}
UNION ALL SELECT 'transaction_silver', count(*), sum(amount) FROM {{transaction_silver}}
UNION ALL SELECT 'active_customers', count(*), NULL FROM {{active_customers}}
UNION ALL SELECT 'customer_summary_gold', count(*), sum(total_balance) FROM {{customer_summary_gold}}
UNION ALL SELECT 'daily_transaction_summary_gold', count(*), sum(total_amount) FROM {{daily_transaction_summary_gold}}
UNION ALL SELECT 'customer_behavior_gold', count(*), sum(total_transaction_amount) FROM {{customer_behavior_gold}}
