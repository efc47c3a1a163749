SELECT transaction_id, account_id, customer_id, amount, transaction_date,
       CASE WHEN account_id IS NULL THEN 'NO_ACCOUNT_ID'
            WHEN account_id NOT IN (SELECT account_id FROM {{kept_account_changes}}) THEN 'ACCOUNT_UNKNOWN'
            WHEN accounts.account_id IS NULL THEN 'ACCOUNT_DELETED'
            WHEN customer_id IS NULL THEN 'NO_CUSTOMER_ID'
            WHEN customer_id NOT IN (SELECT customer_id FROM {{customer_silver}}) THEN 'CUSTOMER_UNKNOWN'
            ELSE 'CUSTOMER_DELETED' END AS reason
FROM {{ledger}}
LEFT JOIN {{account_silver}} AS accounts USING (account_id)
ANTI JOIN {{active_customers}} USING (customer_id)
