WITH versions AS (
    SELECT account_id, balance, op_ts, lead(op_ts) OVER (PARTITION BY account_id ORDER BY op_ts) AS next_op_ts
    FROM {{kept_account_changes}}
    QUALIFY op_type <> 'D'
), shares AS (
    SELECT account_id, balance, month_start::DATE AS month_start,
           epoch_us(least(next_op_ts, month_start + INTERVAL 1 MONTH, TIMESTAMP '2024-06-30 18:00:00'))
               - epoch_us(greatest(op_ts, month_start)) AS micros
    FROM versions, generate_series(TIMESTAMP '2023-12-01', TIMESTAMP '2024-06-01', INTERVAL 1 MONTH) AS months(month_start)
)
SELECT account_id, month_start,
       (sum(micros) // 1000000)::BIGINT AS open_seconds,
       min(balance) AS lowest_balance,
       max(balance) AS highest_balance,
       ((sum((balance * 100)::HUGEINT * micros) // sum(micros))::BIGINT * 0.01)::DECIMAL(15, 2) AS average_balance
FROM shares
WHERE micros > 0
GROUP BY account_id, month_start
