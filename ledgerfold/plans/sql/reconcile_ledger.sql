WITH source AS (SELECT * FROM source_transactions WHERE amount <> 0),
     ledger AS (SELECT * FROM {{ledger}} WHERE op_ts < '2024-02-01')
SELECT transaction_date::DATE AS transaction_day,
       count(*) FILTER (in_source) AS source_rows,
       count(*) FILTER (NOT in_source) AS ledger_rows,
       sum(if(in_source, amount, 0))::DECIMAL(25, 2) AS source_amount,
       sum(if(in_source, 0, amount))::DECIMAL(25, 2) AS ledger_amount,
       count(*) FILTER (in_source AND found IS NOT TRUE) AS missing_in_ledger,
       count(*) FILTER (NOT in_source AND found IS NOT TRUE) AS missing_in_source,
       source_rows = ledger_rows AND source_amount = ledger_amount
           AND missing_in_ledger + missing_in_source = 0 AS balanced
FROM (
    SELECT true AS in_source, transaction_date, amount, transaction_id IN (SELECT transaction_id FROM ledger) AS found
    FROM source
    UNION ALL
    SELECT false, transaction_date, amount, transaction_id IN (SELECT transaction_id FROM source) FROM ledger
)
GROUP BY 1
