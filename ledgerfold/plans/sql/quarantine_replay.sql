-- A delete's values never show, so filling them in is the same as exempting it from the drop rules.
WITH old AS {{report_rows}}, rescued AS {{rescued_values}}, new AS (
    WITH customer_cdc AS (
        SELECT * EXCLUDE (money, days, times) REPLACE (
            if(op_type = 'D', '@', email) AS email, coalesce(date_of_birth, days['date_of_birth']) AS date_of_birth)
        FROM customer_cdc LEFT JOIN rescued USING (_rescued_data)
    ), account_cdc AS (
        SELECT * EXCLUDE (money, days, times) REPLACE (
            if(op_type = 'D', 0, coalesce(raw.balance, money['balance'])) AS balance,
            coalesce(opened_date, if(raw.balance IS NULL, days['opened_date'], NULL)) AS opened_date)
        FROM account_cdc AS raw LEFT JOIN rescued USING (_rescued_data)
    ), transaction_cdc AS (
        SELECT * EXCLUDE (money, days, times) REPLACE (
            coalesce(raw.amount, money['amount']) AS amount,
            coalesce(transaction_date, if(raw.amount IS NULL, times['transaction_date'], NULL)) AS transaction_date)
        FROM transaction_cdc AS raw LEFT JOIN rescued USING (_rescued_data)
    )
    SELECT * FROM {{report_rows}}
), pairs AS (
    SELECT report, customer_id, transaction_date, account_type, transaction_type,
           any_value({count: count, amount: amount, content: content::VARCHAR}) FILTER (side = 'old') AS was,
           any_value({count: count, amount: amount, content: content::VARCHAR}) FILTER (side = 'new') AS now
    FROM (SELECT 'old' AS side, * FROM old UNION ALL SELECT 'new', * FROM new)
    GROUP BY ALL
)
SELECT * EXCLUDE (was, now),
       CASE WHEN was IS NULL THEN 'ADDED' WHEN now IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change_kind,
       was.count AS old_count, now.count AS new_count, was.amount AS old_amount, now.amount AS new_amount
FROM pairs
WHERE was.content IS DISTINCT FROM now.content
