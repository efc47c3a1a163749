-- The tier, reset protection and size of the thirteen stored tables.
SELECT dataset,
       CASE WHEN ends_with(dataset, '_raw') THEN 'bronze'
            WHEN ends_with(dataset, '_clean') THEN 'bronze_clean'
            WHEN ends_with(dataset, '_gold') THEN 'gold'
            ELSE 'silver' END AS quality,
       dataset <> 'active_customers' AS reset_allowed,
       row_count
FROM (
    SELECT dataset, row_count FROM {{derived_table_totals}}
    UNION ALL SELECT 'customer_bronze_raw', count(*) FROM customer_cdc
    UNION ALL SELECT 'account_bronze_raw', count(*) FROM account_cdc
    UNION ALL SELECT 'transaction_bronze_raw', count(*) FROM transaction_cdc
)
