SELECT *,
       customers / sum(customers) OVER () AS customer_share,
       total_balance::DOUBLE / nullif(sum(total_balance) OVER (), 0)::DOUBLE AS balance_share
FROM (
    SELECT customer_tier, transaction_frequency,
           count(*) AS customers,
           coalesce(sum(total_balance), 0)::DECIMAL(25, 2) AS total_balance,
           coalesce(sum(total_transactions), 0)::BIGINT AS total_transactions
    FROM {{customer_behavior_gold}}
    GROUP BY ALL
)
