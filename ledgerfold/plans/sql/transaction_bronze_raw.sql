SELECT texts['transaction_id']::BIGINT AS transaction_id,
       texts['account_id']::BIGINT AS account_id,
       texts['transaction_type'] AS transaction_type,
       texts['amount']::DECIMAL(15, 2) AS amount,
       instants['transaction_date'] AS transaction_date,
       texts['description'] AS description,
       texts['merchant'] AS merchant,
       texts['status'] AS status,
       texts['op_type'] AS op_type,
       instants['op_ts'] AS op_ts,
       instants['source_ts'] AS source_ts,
       _rescued_data, _file_name, _load_timestamp
FROM {{json_records}}
WHERE feed = 'transactions'
