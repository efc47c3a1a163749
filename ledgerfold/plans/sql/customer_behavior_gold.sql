-- The mean is worked out in whole millionths, halves away from zero.
SELECT * EXCLUDE (days_since),
       CASE WHEN days_since > 0 AND total_transactions > days_since THEN 'HIGH'
            WHEN days_since > 0 AND 2 * total_transactions > days_since THEN 'MEDIUM'
            ELSE 'LOW' END AS transaction_frequency
FROM {{customer_summary_gold}}
LEFT JOIN (
    SELECT customer_id,
           count(transaction_id) AS total_transactions,
           sum(amount)::DECIMAL(25, 2) AS total_transaction_amount,
           ((((sum(amount) * 2000000)::HUGEINT + sign(sum(amount)) * count(*)) // (2 * count(*)))::DECIMAL(19, 0)
               * 0.000001)::DECIMAL(19, 6) AS avg_transaction_amount,
           count(DISTINCT transaction_type) AS unique_transaction_types,
           max(transaction_date) AS last_transaction_date,
           DATE '2024-06-30' - max(transaction_date)::DATE AS days_since
    FROM {{transaction_analytics}}
    GROUP BY customer_id
) USING (customer_id)
