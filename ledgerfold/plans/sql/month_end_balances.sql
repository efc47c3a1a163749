WITH states AS (
    SELECT account_id, last_day(month) AS month_end, customer_id, account_type, status, balance
    FROM generate_series(DATE '2023-12-01', DATE '2024-06-01', INTERVAL 1 MONTH) AS months(month)
    JOIN {{kept_account_changes}} ON op_ts < month + INTERVAL 1 MONTH
    QUALIFY op_ts = max(op_ts) OVER (PARTITION BY account_id, month) AND op_type <> 'D'
)
SELECT this.*, (this.balance - earlier.balance)::DECIMAL(16, 2) AS balance_change
FROM states AS this
LEFT JOIN states AS earlier
    ON earlier.account_id = this.account_id AND earlier.month_end = last_day(this.month_end - INTERVAL 1 MONTH)
