WITH usable AS (
    SELECT *, bool_and(source_ts IS NOT NULL) OVER (PARTITION BY feed, record_id, op_ts) AS is_ordered
    FROM {{all_changes}}
    WHERE op_type IN ('I', 'U', 'D') AND record_id IS NOT NULL AND op_ts IS NOT NULL
), steps AS (
    SELECT feed, record_id, op_ts, if(is_ordered, source_ts, NULL) AS moment,
           bool_or(op_type = 'I') AS inserts, bool_or(op_type = 'D') AS deletes
    FROM usable
    GROUP BY ALL
), gaps AS (
    SELECT feed, record_id, op_ts,
           lag(op_ts) OVER life AS previous_op_ts,
           CASE WHEN inserts AND deletes OR lag(inserts AND deletes) OVER life THEN NULL
                WHEN inserts AND NOT lag(deletes, 1, true) OVER life THEN 'DELETE'
                WHEN NOT inserts AND lag(deletes, 1, true) OVER life THEN 'INSERT' END AS missing
    FROM steps
    WINDOW life AS (PARTITION BY feed, record_id ORDER BY op_ts, moment)
    QUALIFY missing IS NOT NULL
)
SELECT feed, record_id, op_ts, previous_op_ts,
       if(EXISTS (
           FROM {{all_changes}} AS other
           WHERE other.feed = gaps.feed AND other.record_id = gaps.record_id
             AND upper(trim(other.op_type, ' ')) = missing[1]
             AND (other.op_ts IS NULL OR other.op_type <> missing[1] AND other.op_ts <= gaps.op_ts
                  AND (previous_op_ts IS NULL OR other.op_ts >= previous_op_ts))
       ), 'UNUSABLE_', 'LOST_') || missing AS finding
FROM gaps
