SELECT (4 - grouping(year) - grouping(month) - grouping(account_type) - grouping(transaction_type))::INT AS depth,
       year, month, account_type, transaction_type,
       count(transaction_id) AS transaction_count,
       sum(amount)::DECIMAL(25, 2) AS total_amount,
       count(DISTINCT customer_id) AS customers
FROM (SELECT *, year(transaction_date)::INT AS year, month(transaction_date)::INT AS month FROM {{transaction_analytics}})
GROUP BY ROLLUP (year, month, account_type, transaction_type)
HAVING count(*) > 0
