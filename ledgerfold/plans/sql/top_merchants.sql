SELECT month_start,
       (row_number() OVER (PARTITION BY month_start ORDER BY total_amount DESC, merchant))::INT AS merchant_rank,
       merchant, total_amount, payments, accounts
FROM (
    SELECT date_trunc('month', transaction_date)::DATE AS month_start, upper(merchant) AS merchant,
           sum(amount)::DECIMAL(25, 2) AS total_amount, count(*) AS payments, count(DISTINCT account_id) AS accounts
    FROM {{ledger}}
    WHERE transaction_type = 'WITHDRAWAL' AND transaction_date IS NOT NULL AND merchant <> ''
    GROUP BY 1, 2
)
QUALIFY merchant_rank <= 10
