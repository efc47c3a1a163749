SELECT account_id,
       CASE WHEN o.account_id IS NULL THEN 'INSERT' WHEN n.account_id IS NULL THEN 'DELETE' ELSE 'UPDATE' END
           AS merge_action,
       o.balance AS old_balance, n.balance AS new_balance,
       o.status AS old_status, n.status AS new_status,
       o.op_ts AS old_op_ts, n.op_ts AS new_op_ts
FROM (
    WITH account_cdc AS (SELECT * FROM account_cdc WHERE _load_timestamp < '2024-06-01')
    SELECT * FROM {{account_silver}}
) AS o
FULL JOIN {{account_silver}} AS n USING (account_id)
WHERE (o.op_ts, o.customer_id, o.account_type, o.account_number, o.balance, o.status, o.opened_date, o.closed_date)
      IS DISTINCT FROM
      (n.op_ts, n.customer_id, n.account_type, n.account_number, n.balance, n.status, n.opened_date, n.closed_date)
