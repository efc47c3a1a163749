WITH filled AS (
    SELECT 'customer_silver' AS dataset, count(*) AS row_count,
           ['customer_id bigint', 'first_name string', 'last_name string', 'email string', 'phone string',
            'address string', 'date_of_birth date', 'created_date timestamp', 'updated_date timestamp',
            'is_active boolean', 'cdc_timestamp timestamp'] AS declared,
           [count(customer_id), count(first_name), count(last_name), count(email), count(phone),
            count(address), count(date_of_birth), count(created_date), count(updated_date),
            count(is_active), count(cdc_timestamp)] AS counts
    FROM {{customer_silver}}
    UNION ALL
    SELECT 'account_silver', count(*),
           ['account_id bigint', 'customer_id bigint', 'account_type string', 'account_number string',
            'balance decimal(15,2)', 'status string', 'opened_date date', 'closed_date date', 'cdc_timestamp timestamp'],
           [count(account_id), count(customer_id), count(account_type), count(account_number),
            count(balance), count(status), count(opened_date), count(closed_date), count(cdc_timestamp)]
    FROM {{account_silver}}
    UNION ALL
    SELECT 'transaction_silver', count(*),
           ['transaction_id bigint', 'account_id bigint', 'transaction_type string', 'amount decimal(15,2)',
            'transaction_date timestamp', 'description string', 'merchant string', 'status string',
            'cdc_timestamp timestamp'],
           [count(transaction_id), count(account_id), count(transaction_type), count(amount),
            count(transaction_date), count(description), count(merchant), count(status), count(cdc_timestamp)]
    FROM {{transaction_silver}}
)
SELECT dataset,
       split_part(declared[place], ' ', 1) AS column_name,
       place::INT AS ordinal,
       split_part(declared[place], ' ', 2) AS data_type,
       column_name NOT IN ('phone', 'address', 'date_of_birth', 'closed_date', 'description', 'merchant') AS is_required,
       row_count,
       row_count - counts[place] AS null_count,
       NOT is_required OR null_count = 0 AS conforms
FROM (SELECT *, generate_subscripts(declared, 1) AS place FROM filled)
