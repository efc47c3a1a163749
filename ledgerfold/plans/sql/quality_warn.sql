WITH customers AS (SELECT * FROM customer_cdc WHERE op_type IN ('I', 'U', 'D')),
     accounts AS (SELECT * FROM account_cdc WHERE op_type IN ('I', 'U', 'D')),
     transactions AS (SELECT * FROM transaction_cdc WHERE op_type IN ('I', 'U')),
     cleaned AS {{customer_bronze_clean}},
     versions AS (SELECT * FROM cleaned WHERE op_type <> 'D' AND customer_id IS NOT NULL AND op_ts IS NOT NULL)
SELECT dataset, rule_name, rule_action, checked_rows, checked_rows - passed_rows AS failed_rows
FROM (
    SELECT 'customer_bronze_clean', 'valid_customer_id', 'warn', count(*), count(customer_id) FROM customers
    UNION ALL SELECT 'customer_bronze_clean', 'valid_email', 'drop', count(*),
                     count(*) FILTER (contains(email, '@')) FROM customers
    UNION ALL SELECT 'customer_bronze_clean', 'valid_timestamp', 'fail', count(*), count(op_ts) FROM cleaned
    UNION ALL SELECT 'account_bronze_clean', 'valid_account_id', 'warn', count(*), count(account_id) FROM accounts
    UNION ALL SELECT 'account_bronze_clean', 'valid_customer_reference', 'warn', count(*),
                     count(customer_id) FROM accounts
    UNION ALL SELECT 'account_bronze_clean', 'valid_balance', 'drop', count(*),
                     count(*) FILTER (balance >= 0) FROM accounts
    UNION ALL SELECT 'transaction_bronze_clean', 'valid_transaction_id', 'warn', count(*),
                     count(transaction_id) FROM transactions
    UNION ALL SELECT 'transaction_bronze_clean', 'valid_account_reference', 'warn', count(*),
                     count(account_id) FROM transactions
    UNION ALL SELECT 'transaction_bronze_clean', 'valid_amount', 'drop', count(*),
                     count(*) FILTER (amount <> 0) FROM transactions
    UNION ALL SELECT 'transaction_bronze_clean', 'valid_transaction_type', 'warn', count(*),
                     count(*) FILTER (upper(trim(transaction_type, ' ')) IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER'))
              FROM transactions
    UNION ALL SELECT 'customer_silver', 'valid_dob', 'drop', count(*),
                     count(*) FILTER (date_of_birth <= DATE '2024-06-30') FROM versions
    UNION ALL SELECT 'customer_silver', 'adult_customers', 'fail', count(*),
                     count(*) FILTER (DATE '2024-06-30' - date_of_birth >= 6570)
              FROM versions WHERE date_of_birth <= DATE '2024-06-30'
) AS counts(dataset, rule_name, rule_action, checked_rows, passed_rows)
