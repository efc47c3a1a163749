-- The full join with one row keeps the columns of an empty table in the list.
WITH cells AS (
    SELECT 'customers' AS feed, * FROM (UNPIVOT (
        SELECT _file_name, {'text': COLUMNS('^[^_]')::VARCHAR, 'type': typeof(COLUMNS('^[^_]'))}
        FROM customer_cdc FULL JOIN (SELECT 1 AS _one) ON false
    ) ON COLUMNS(* EXCLUDE (_file_name)) INTO NAME column_name VALUE cell)
    UNION ALL
    SELECT 'accounts', * FROM (UNPIVOT (
        SELECT _file_name, {'text': COLUMNS('^[^_]')::VARCHAR, 'type': typeof(COLUMNS('^[^_]'))}
        FROM account_cdc FULL JOIN (SELECT 1 AS _one) ON false
    ) ON COLUMNS(* EXCLUDE (_file_name)) INTO NAME column_name VALUE cell)
    UNION ALL
    SELECT 'transactions', * FROM (UNPIVOT (
        SELECT _file_name, {'text': COLUMNS('^[^_]')::VARCHAR, 'type': typeof(COLUMNS('^[^_]'))}
        FROM transaction_cdc FULL JOIN (SELECT 1 AS _one) ON false
    ) ON COLUMNS(* EXCLUDE (_file_name)) INTO NAME column_name VALUE cell)
)
SELECT feed, column_name,
       count(_file_name) AS row_count,
       count(_file_name) - count(cell.text) AS null_count,
       count(DISTINCT cell.text) AS distinct_count,
       if(any_value(cell.type) = 'VARCHAR', count(*) FILTER (cell.text LIKE ' %' OR cell.text LIKE '% '), NULL)
           AS padded_count,
       if(any_value(cell.type) = 'VARCHAR', max(length(cell.text)), NULL)::INT AS max_length
FROM cells
GROUP BY feed, column_name
