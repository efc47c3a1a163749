SELECT * REPLACE (
    trim(account_number, ' ') AS account_number,
    upper(trim(account_type, ' ')) AS account_type,
    upper(trim(status, ' ')) AS status)
FROM account_cdc
WHERE op_type IN ('I', 'U', 'D') AND balance >= 0
