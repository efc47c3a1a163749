SELECT transaction_id,
       count(*) AS copies,
       count(DISTINCT amount) AS distinct_amounts,
       count(DISTINCT _file_name) AS distinct_files,
       min(_load_timestamp) AS first_loaded_at,
       max(_load_timestamp) AS last_loaded_at,
       (sum(amount) - first(amount ORDER BY _load_timestamp, amount))::DECIMAL(25, 2) AS excess_amount
FROM {{ledger}}
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING count(*) > 1
