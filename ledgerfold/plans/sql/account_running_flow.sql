SELECT account_id, transaction_id, transaction_date, transaction_type,
       if(transaction_type = 'DEPOSIT', amount, -amount) AS signed_amount,
       (sum(signed_amount) OVER (PARTITION BY account_id ORDER BY transaction_date))::DECIMAL(25, 2) AS running_net
FROM {{ledger}}
WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL
  AND transaction_type IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER')
