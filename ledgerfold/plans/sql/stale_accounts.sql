SELECT account_id,
       published.balance AS published_balance,
       published.op_ts AS published_op_ts,
       count(DISTINCT dropped.op_ts) OVER (PARTITION BY account_id) AS missed_changes,
       dropped.op_ts AS latest_op_ts,
       dropped.balance AS latest_balance,
       CASE WHEN dropped.op_type = 'D' THEN 'MISSED_DELETE'
            WHEN dropped.balance < 0 THEN 'OVERDRAWN'
            ELSE 'NO_BALANCE' END AS reason
FROM {{account_silver}} AS published
JOIN account_cdc AS dropped USING (account_id)
WHERE dropped.op_type IN ('I', 'U', 'D') AND dropped.op_ts > published.op_ts
  AND (dropped.balance IS NULL OR dropped.balance < 0)
QUALIFY row_number() OVER (
    PARTITION BY account_id
    ORDER BY dropped.op_ts DESC, dropped.source_ts DESC, dropped.op_type = 'D' DESC, dropped.balance DESC) = 1
