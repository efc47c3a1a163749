SELECT DISTINCT transaction_id, account_id, transaction_type, amount, transaction_date, op_ts FROM {{ledger}}
