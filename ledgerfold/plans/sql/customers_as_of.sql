SELECT customer_id, first_name, last_name, email, phone, address, valid_from, valid_to
FROM {{customer_silver}}
WHERE valid_from <= '2024-04-01' AND (valid_to IS NULL OR valid_to > '2024-04-01')
