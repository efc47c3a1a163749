SELECT customer_id, first_name, last_name, email, phone, op_type, op_ts, _file_name FROM customer_cdc
