SELECT * EXCLUDE (op_type, _rescued_data, _file_name, _load_timestamp), op_type = 'D' AS is_delete
FROM {{kept_account_changes}}
QUALIFY op_ts >= '2024-05-01' OR op_ts = max(op_ts) FILTER (op_ts < '2024-05-01') OVER (PARTITION BY account_id)
