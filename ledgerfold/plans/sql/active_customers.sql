SELECT customer_id, first_name, last_name, email, phone, date_of_birth, created_date
FROM {{customer_silver}}
WHERE is_active
