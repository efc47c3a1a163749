SELECT coalesce(earlier.customer_tier, 'NONE') AS from_tier,
       coalesce(later.customer_tier, 'NONE') AS to_tier,
       count(*) AS customers,
       coalesce(sum(earlier.total_balance), 0)::DECIMAL(25, 2) AS balance_before,
       coalesce(sum(later.total_balance), 0)::DECIMAL(25, 2) AS balance_after
FROM (
    WITH customer_cdc AS (SELECT * FROM customer_cdc WHERE op_ts < '2024-04-01'),
         account_cdc AS (SELECT * FROM account_cdc WHERE op_ts < '2024-04-01')
    SELECT * FROM {{customer_summary_gold}}
) AS earlier
FULL JOIN {{customer_summary_gold}} AS later USING (customer_id)
GROUP BY ALL
