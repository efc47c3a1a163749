SELECT load_day, rule_name,
       count(*) AS checked_rows,
       count(*) FILTER (passed IS NOT TRUE) AS failed_rows,
       failed_rows / checked_rows AS failed_share
FROM (
    SELECT _load_timestamp::DATE AS load_day,
           unnest(['valid_transaction_id', 'valid_account_reference', 'valid_amount', 'valid_transaction_type'])
               AS rule_name,
           unnest([transaction_id IS NOT NULL, account_id IS NOT NULL, amount <> 0,
                   upper(trim(transaction_type, ' ')) IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER')]) AS passed
    FROM transaction_cdc
    WHERE op_type IN ('I', 'U')
)
GROUP BY load_day, rule_name
