SELECT _file_name AS file_name,
       if(file_arrived_at < '2024-03-01', 1, 3) AS run_no,
       count(*) AS row_count,
       sum(texts['amount']::DECIMAL(15, 2))::DECIMAL(25, 2) AS total_amount
FROM {{json_records}}
WHERE feed = 'transactions'
GROUP BY ALL
