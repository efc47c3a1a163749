SELECT customer_id, count(*) AS total_accounts, sum(balance)::DECIMAL(25, 2) AS total_balance,
       CASE WHEN total_balance >= 100000 THEN 'PREMIUM'
            WHEN total_balance >= 50000 THEN 'GOLD'
            WHEN total_balance >= 10000 THEN 'SILVER'
            ELSE 'STANDARD' END AS customer_tier
FROM {{account_silver}}
WHERE status = 'ACTIVE' AND customer_id IS NOT NULL
GROUP BY customer_id
