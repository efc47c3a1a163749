-- The ledger's rows and money per month of the transaction date.
SELECT year, month, count(*) AS row_count, sum(amount)::DECIMAL(25, 2) AS total_amount
FROM {{transaction_silver}}
GROUP BY year, month
