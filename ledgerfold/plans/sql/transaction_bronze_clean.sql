SELECT * REPLACE (
    upper(trim(transaction_type, ' ')) AS transaction_type,
    trim(description, ' ') AS description,
    trim(merchant, ' ') AS merchant,
    upper(trim(status, ' ')) AS status)
FROM transaction_cdc
WHERE op_type IN ('I', 'U') AND amount <> 0
