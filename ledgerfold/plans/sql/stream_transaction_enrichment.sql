SELECT transaction_id, account_id, transaction_type, amount, transaction_date,
       account_type, accounts.status AS account_status, customer_id, last_name, customer_tier
FROM {{ledger}}
LEFT JOIN {{account_silver}} AS accounts USING (account_id)
LEFT JOIN {{customer_summary_gold}} USING (customer_id)
