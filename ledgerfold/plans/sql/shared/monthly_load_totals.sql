-- The delivered files, rows and money of the raw transactions per month of loading.
SELECT date_trunc('month', _load_timestamp)::DATE AS load_month,
       count(DISTINCT _file_name) AS files_before,
       count(*) AS row_count,
       sum(amount)::DECIMAL(25, 2) AS total_amount
FROM transaction_cdc
GROUP BY load_month
