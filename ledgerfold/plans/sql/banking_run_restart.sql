WITH customer_cdc AS {{customer_bronze_raw}},
     account_cdc AS {{account_bronze_raw}},
     transaction_cdc AS {{transaction_bronze_raw}}
SELECT dataset, row_count, money_total::DECIMAL(25, 2) AS money_total
FROM (
    SELECT * FROM {{derived_table_totals}}
    UNION ALL SELECT 'customer_bronze_raw', count(*), NULL FROM customer_cdc
    UNION ALL SELECT 'account_bronze_raw', count(*), sum(balance) FROM account_cdc
    UNION ALL SELECT 'transaction_bronze_raw', count(*), sum(amount) FROM transaction_cdc
)
