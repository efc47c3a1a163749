SELECT * EXCLUDE (op_type, _rescued_data, _file_name, _load_timestamp)
FROM (SELECT * FROM {{transaction_bronze_clean}} UNION ALL SELECT * FROM transaction_cdc WHERE op_type = 'D')
WHERE transaction_id IS NOT NULL AND op_ts IS NOT NULL
QUALIFY op_type <> 'D' AND row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY op_ts DESC, source_ts DESC, op_type = 'D' DESC, account_id DESC, transaction_type DESC, amount DESC,
             transaction_date DESC, description DESC, merchant DESC, status DESC) = 1
