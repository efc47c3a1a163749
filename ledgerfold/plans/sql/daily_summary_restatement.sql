SELECT coalesce(o.transaction_date, n.transaction_date) AS transaction_date,
       coalesce(o.account_type, n.account_type) AS account_type,
       coalesce(o.transaction_type, n.transaction_type) AS transaction_type,
       CASE WHEN o.transaction_date IS NULL THEN 'ADDED' WHEN n.transaction_date IS NULL THEN 'REMOVED' ELSE 'CHANGED' END
           AS change_kind,
       o.transaction_count AS old_count, n.transaction_count AS new_count,
       o.total_amount AS old_amount, n.total_amount AS new_amount
FROM (
    WITH customer_cdc AS (SELECT * FROM customer_cdc WHERE _load_timestamp < '2024-06-01'),
         account_cdc AS (SELECT * FROM account_cdc WHERE _load_timestamp < '2024-06-01'),
         transaction_cdc AS (SELECT * FROM transaction_cdc WHERE _load_timestamp < '2024-06-01')
    SELECT * FROM {{daily_transaction_summary_gold}}
) AS o
FULL JOIN {{daily_transaction_summary_gold}} AS n
    ON o.transaction_date = n.transaction_date
   AND o.account_type IS NOT DISTINCT FROM n.account_type
   AND o.transaction_type IS NOT DISTINCT FROM n.transaction_type
WHERE coalesce(o.transaction_date, n.transaction_date) < '2024-06-01'
  AND (old_count IS DISTINCT FROM new_count OR old_amount IS DISTINCT FROM new_amount)
