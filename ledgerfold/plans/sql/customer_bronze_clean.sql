SELECT * EXCLUDE (_rescued_data) REPLACE (
    trim(first_name, ' ') AS first_name,
    trim(last_name, ' ') AS last_name,
    lower(trim(email, ' ')) AS email,
    regexp_replace(phone, '[^0-9]', ' ', 'g') AS phone)
FROM customer_cdc
WHERE op_type IN ('I', 'U', 'D') AND contains(email, '@')
