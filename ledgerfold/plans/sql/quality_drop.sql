SELECT 'customers' AS feed, 'valid_email' AS rule_name, customer_id AS record_id,
       lower(trim(email, ' ')) AS bad_value, op_type, op_ts, _file_name
FROM customer_cdc
WHERE op_type IN ('I', 'U', 'D') AND (email IS NULL OR NOT contains(email, '@'))
UNION ALL
SELECT 'customers', 'valid_dob', customer_id, date_of_birth::VARCHAR, op_type, op_ts, _file_name
FROM {{customer_bronze_clean}}
WHERE op_type <> 'D' AND customer_id IS NOT NULL AND op_ts IS NOT NULL
  AND (date_of_birth IS NULL OR date_of_birth > DATE '2024-06-30')
UNION ALL
SELECT 'accounts', 'valid_balance', account_id, balance::VARCHAR, op_type, op_ts, _file_name
FROM account_cdc
WHERE op_type IN ('I', 'U', 'D') AND (balance IS NULL OR balance < 0)
UNION ALL
SELECT 'transactions', 'valid_amount', transaction_id, amount::VARCHAR, op_type, op_ts, _file_name
FROM transaction_cdc
WHERE op_type IN ('I', 'U') AND (amount IS NULL OR amount = 0)
