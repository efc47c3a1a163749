SELECT feed, record_id, op_ts AS deleted_at,
       coalesce(lag(op_type) OVER in_order <> 'D', false) AS was_live,
       min(op_ts) FILTER (op_type <> 'D') OVER (in_order ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS revived_at
FROM (
    SELECT 'customers' AS feed, customer_id AS record_id, op_type, op_ts FROM {{kept_customer_changes}}
    UNION ALL SELECT 'accounts', account_id, op_type, op_ts FROM {{kept_account_changes}}
)
WINDOW in_order AS (PARTITION BY feed, record_id ORDER BY op_ts)
QUALIFY op_type = 'D'
