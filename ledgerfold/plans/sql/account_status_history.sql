WITH marked AS (
    SELECT *,
           lead(op_ts) OVER in_order AS next_op_ts,
           (op_type = 'D', customer_id, account_type, status)
               IS DISTINCT FROM lag((op_type = 'D', customer_id, account_type, status)) OVER in_order AS opens
    FROM {{kept_account_changes}}
    WINDOW in_order AS (PARTITION BY account_id ORDER BY op_ts)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account_id ORDER BY op_ts) AS period FROM marked
)
SELECT account_id, min(op_ts) AS valid_from, last(next_op_ts ORDER BY op_ts) AS valid_to,
       customer_id, account_type, status,
       count(*) AS change_count,
       first(balance ORDER BY op_ts) AS opening_balance,
       last(balance ORDER BY op_ts) AS closing_balance
FROM numbered
WHERE op_type <> 'D'
GROUP BY account_id, period, customer_id, account_type, status
