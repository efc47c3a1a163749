SELECT texts['customer_id']::BIGINT AS customer_id,
       texts['first_name'] AS first_name,
       texts['last_name'] AS last_name,
       texts['email'] AS email,
       texts['phone'] AS phone,
       texts['address'] AS address,
       texts['date_of_birth']::DATE AS date_of_birth,
       instants['created_date'] AS created_date,
       instants['updated_date'] AS updated_date,
       texts['op_type'] AS op_type,
       instants['op_ts'] AS op_ts,
       instants['source_ts'] AS source_ts,
       _rescued_data, _file_name, _load_timestamp
FROM {{json_records}}
WHERE feed = 'customers'
