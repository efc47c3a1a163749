SELECT * EXCLUDE (op_type, _file_name, _load_timestamp), TIMESTAMP '2024-06-30 18:00:00' AS cdc_timestamp
FROM {{kept_account_changes}}
QUALIFY op_ts = max(op_ts) OVER (PARTITION BY account_id) AND op_type <> 'D'
