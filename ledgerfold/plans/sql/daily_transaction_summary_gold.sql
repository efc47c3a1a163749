-- The mean is worked out in whole millionths, halves away from zero.
SELECT transaction_date::DATE AS transaction_date, account_type, transaction_type,
       count(transaction_id) AS transaction_count,
       sum(amount)::DECIMAL(25, 2) AS total_amount,
       ((((sum(amount) * 2000000)::HUGEINT + sign(sum(amount)) * count(*)) // (2 * count(*)))::DECIMAL(19, 0)
           * 0.000001)::DECIMAL(19, 6) AS average_amount,
       min(amount) AS min_amount,
       max(amount) AS max_amount,
       TIMESTAMP '2024-06-30 18:00:00' AS last_updated
FROM {{transaction_analytics}}
GROUP BY 1, 2, 3
