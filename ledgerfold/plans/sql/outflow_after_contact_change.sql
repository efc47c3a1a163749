SELECT customer_id, changed_at,
       count(*) AS outflow_count, sum(amount)::DECIMAL(25, 2) AS outflow_amount, min(transaction_date) AS first_outflow_at
FROM (SELECT DISTINCT customer_id, changed_at FROM {{customer_field_changes}} WHERE field_name IN ('email', 'phone'))
JOIN {{transaction_analytics}} USING (customer_id)
WHERE transaction_type IN ('WITHDRAWAL', 'TRANSFER') AND amount > 0
  AND transaction_date >= changed_at AND transaction_date < changed_at + INTERVAL 72 HOURS
GROUP BY ALL
HAVING sum(amount) >= 500
