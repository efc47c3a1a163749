SELECT customer_id, valid_from AS changed_at, field_name,
       lag(new_value) OVER in_order AS old_value,
       new_value,
       lag(valid_to) OVER in_order < valid_from AS after_delete
FROM (
    SELECT customer_id, valid_from, valid_to,
           unnest(['first_name', 'last_name', 'email', 'phone', 'address', 'date_of_birth']) AS field_name,
           unnest([first_name, last_name, email, phone, address, date_of_birth::VARCHAR]) AS new_value
    FROM {{customer_silver}}
)
WINDOW in_order AS (PARTITION BY customer_id, field_name ORDER BY valid_from)
QUALIFY row_number() OVER in_order > 1 AND old_value IS DISTINCT FROM new_value
