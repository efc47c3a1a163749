WITH account_versions AS (
    SELECT *, lead(op_ts) OVER (PARTITION BY account_id ORDER BY op_ts) AS valid_to
    FROM {{kept_account_changes}}
    QUALIFY op_type <> 'D'
)
SELECT t.transaction_id, t.account_id, t.transaction_date, t.amount,
       a.account_type, a.status AS account_status, a.balance AS account_balance, a.customer_id,
       c.last_name, c.email, c.valid_from AS customer_valid_from
FROM {{ledger}} AS t
LEFT JOIN account_versions AS a
    ON a.account_id = t.account_id
   AND a.op_ts <= t.transaction_date AND t.transaction_date < coalesce(a.valid_to, 'infinity')
LEFT JOIN {{customer_silver}} AS c
    ON c.customer_id = a.customer_id
   AND c.valid_from <= t.transaction_date AND t.transaction_date < coalesce(c.valid_to, 'infinity')
