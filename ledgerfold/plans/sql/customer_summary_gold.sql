SELECT customer_id, first_name, last_name, email,
       count(account_id) AS total_accounts,
       sum(balance)::DECIMAL(25, 2) AS total_balance,
       max(opened_date) AS latest_account_open_date,
       list_sort(list_distinct(list(account_type))) AS account_types,
       CASE WHEN total_balance >= 100000 THEN 'PREMIUM'
            WHEN total_balance >= 50000 THEN 'GOLD'
            WHEN total_balance >= 10000 THEN 'SILVER'
            ELSE 'STANDARD' END AS customer_tier,
       TIMESTAMP '2024-06-30 18:00:00' AS last_updated
FROM {{active_customers}}
LEFT JOIN (SELECT * FROM {{account_silver}} WHERE status = 'ACTIVE') USING (customer_id)
GROUP BY customer_id, first_name, last_name, email
