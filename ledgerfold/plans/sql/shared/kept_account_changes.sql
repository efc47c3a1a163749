-- One cleaned change per account and op_ts, deletes included.
SELECT *
FROM {{account_bronze_clean}}
WHERE account_id IS NOT NULL AND op_ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY account_id, op_ts
    ORDER BY source_ts DESC, op_type = 'D' DESC, customer_id DESC, account_type DESC, account_number DESC,
             balance DESC, status DESC, opened_date DESC, closed_date DESC, _rescued_data DESC) = 1
