WITH changes AS (SELECT * FROM {{transaction_bronze_clean}} WHERE transaction_id IS NOT NULL AND op_ts IS NOT NULL),
pending AS (
    SELECT transaction_id, min(op_ts) AS pending_at, min(op_ts) + INTERVAL 168 HOURS AS deadline
    FROM changes
    WHERE op_type = 'I' AND status = 'PENDING'
    GROUP BY transaction_id
)
SELECT pending.transaction_id, pending_at, op_ts AS settled_at,
       coalesce(status, if(deadline < '2024-06-30 18:00:00', 'OVERDUE', 'OPEN')) AS outcome
FROM pending
LEFT JOIN (SELECT * FROM changes WHERE op_type = 'U' AND status IN ('POSTED', 'FAILED')) AS updates
    ON updates.transaction_id = pending.transaction_id AND op_ts BETWEEN pending_at AND deadline
QUALIFY row_number() OVER (PARTITION BY pending.transaction_id ORDER BY op_ts, status = 'FAILED' DESC) = 1
