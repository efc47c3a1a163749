SELECT account_id, customer_id, account_type, balance, last_transaction_date,
       (DATE '2024-06-30' - last_transaction_date::DATE)::INT AS idle_days
FROM {{account_silver}}
LEFT JOIN (SELECT account_id, max(transaction_date) AS last_transaction_date FROM {{ledger}} GROUP BY ALL)
    USING (account_id)
WHERE status = 'ACTIVE'
  AND (opened_date IS NULL OR opened_date < DATE '2024-06-30' - 90)
  AND (last_transaction_date IS NULL OR last_transaction_date < DATE '2024-06-30' - 90)
