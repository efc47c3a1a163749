SELECT transaction_id, account_id, customer_id, first_name, last_name,
       transaction_type, amount, transaction_date, account_type
FROM {{ledger}}
JOIN {{account_silver}} USING (account_id)
JOIN {{active_customers}} USING (customer_id)
