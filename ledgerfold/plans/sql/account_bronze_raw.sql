SELECT texts['account_id']::BIGINT AS account_id,
       texts['customer_id']::BIGINT AS customer_id,
       texts['account_type'] AS account_type,
       texts['account_number'] AS account_number,
       texts['balance']::DECIMAL(15, 2) AS balance,
       texts['status'] AS status,
       texts['opened_date']::DATE AS opened_date,
       texts['closed_date']::DATE AS closed_date,
       texts['op_type'] AS op_type,
       instants['op_ts'] AS op_ts,
       instants['source_ts'] AS source_ts,
       _rescued_data, _file_name, _load_timestamp
FROM {{json_records}}
WHERE feed = 'accounts'
