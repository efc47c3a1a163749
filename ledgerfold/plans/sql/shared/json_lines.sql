-- Every non-blank line of the three feeds; doc is null unless the line is one JSON object.
SELECT * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at),
       make_timestamp(epoch_us(min(arrived_at) OVER (PARTITION BY feed, file_name))) AS file_arrived_at,
       CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS doc
FROM (
    SELECT 'customers' AS feed, * FROM customer_json
    UNION ALL SELECT 'accounts', * FROM account_json
    UNION ALL SELECT 'transactions', * FROM transaction_json
)
QUALIFY regexp_matches(body, '\S')
