WITH account_cdc AS (
    SELECT * FROM account_cdc WHERE op_ts < '2024-02-01'
), built AS (
    SELECT account_id, customer_id, account_type, account_number, balance, status, opened_date, closed_date
    FROM {{account_silver}}
), source AS (
    SELECT * REPLACE (
        upper(trim(account_type, ' ')) AS account_type,
        trim(account_number, ' ') AS account_number,
        upper(trim(status, ' ')) AS status)
    FROM source_accounts
)
SELECT *, TIMESTAMP '2024-02-01' AS op_ts, TIMESTAMP '2024-02-01' AS source_ts,
       if(balance >= 0, NULL, 'valid_balance') AS blocked_by
FROM (
    SELECT *, if(account_id IN (SELECT account_id FROM built), 'U', 'I') AS op_type FROM (FROM source EXCEPT FROM built)
    UNION ALL
    SELECT *, 'D' FROM built ANTI JOIN source USING (account_id)
)
