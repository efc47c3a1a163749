SELECT * EXCLUDE (op_type, _file_name, _load_timestamp),
       year(transaction_date)::INT AS year,
       month(transaction_date)::INT AS month,
       day(transaction_date)::INT AS day,
       TIMESTAMP '2024-06-30 18:00:00' AS cdc_timestamp
FROM {{ledger}}
