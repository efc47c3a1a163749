-- One cleaned change per customer and op_ts, deletes included.
SELECT *
FROM {{customer_bronze_clean}}
WHERE customer_id IS NOT NULL AND op_ts IS NOT NULL AND (op_type = 'D' OR date_of_birth <= DATE '2024-06-30')
QUALIFY row_number() OVER (
    PARTITION BY customer_id, op_ts
    ORDER BY source_ts DESC, op_type = 'D' DESC, first_name DESC, last_name DESC, email DESC, phone DESC,
             address DESC, date_of_birth DESC, created_date DESC, updated_date DESC) = 1
