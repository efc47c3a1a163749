SELECT 'history' AS flow_name, transaction_id, account_id, upper(trim(transaction_type, ' ')) AS transaction_type,
       amount, transaction_date
FROM source_transactions
WHERE transaction_date < '2023-12-01' AND amount <> 0
UNION ALL
SELECT 'live', transaction_id, account_id, transaction_type, amount, transaction_date FROM {{ledger}}
