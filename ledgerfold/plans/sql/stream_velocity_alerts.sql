WITH withdrawals AS (
    SELECT DISTINCT transaction_id, account_id, transaction_date, amount,
           time_bucket(INTERVAL 5 MINUTES, transaction_date) AS slot
    FROM {{ledger}}
    WHERE transaction_type = 'WITHDRAWAL' AND account_id IS NOT NULL AND transaction_date IS NOT NULL
)
SELECT account_id, window_start, window_start + INTERVAL 10 MINUTES AS window_end,
       count(*) AS withdrawals, sum(amount)::DECIMAL(25, 2) AS total_amount
FROM (SELECT *, unnest([slot, slot - INTERVAL 5 MINUTES]) AS window_start FROM withdrawals)
GROUP BY account_id, window_start
HAVING count(*) >= 5
