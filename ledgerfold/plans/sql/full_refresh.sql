SELECT dataset, dataset <> 'active_customers' AS was_reset, early.row_count AS rows_before, whole.row_count AS rows_after
FROM (
    WITH customer_cdc AS (SELECT * FROM customer_cdc WHERE _load_timestamp < '2024-04-01'),
         account_cdc AS (SELECT * FROM account_cdc WHERE _load_timestamp < '2024-04-01'),
         transaction_cdc AS (SELECT * FROM transaction_cdc WHERE _load_timestamp < '2024-04-01')
    SELECT * FROM {{derived_table_totals}}
) AS early
JOIN {{derived_table_totals}} AS whole USING (dataset)
