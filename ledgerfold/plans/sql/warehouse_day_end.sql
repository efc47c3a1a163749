-- clock: 2024-07-31 06:00:00
WITH customer_cdc AS {{customer_bronze_raw}},
     account_cdc AS {{account_bronze_raw}},
     transaction_cdc AS {{transaction_bronze_raw}}
SELECT dataset, customer_id, account_id, transaction_id, account_type, transaction_type, amount,
       total_amount, total_balance, excess_amount, reason, idle_days, last_updated
FROM (
    SELECT 'update_customer_summary' AS dataset, * FROM {{update_customer_summary}}
    UNION ALL BY NAME SELECT 'update_transaction_summary' AS dataset, * FROM {{update_transaction_summary}}
    UNION ALL BY NAME SELECT 'orphan_transactions' AS dataset, * FROM {{orphan_transactions}}
    UNION ALL BY NAME SELECT 'duplicate_transactions' AS dataset, * FROM {{duplicate_transactions}}
    UNION ALL BY NAME SELECT 'stale_accounts' AS dataset, * FROM {{stale_accounts}}
    UNION ALL BY NAME SELECT 'dormant_accounts' AS dataset, * FROM {{dormant_accounts}}
)
