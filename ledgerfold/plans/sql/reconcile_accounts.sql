SELECT account_id,
       CASE WHEN f.account_id IS NULL THEN 'ONLY_IN_SOURCE'
            WHEN s.account_id IS NULL THEN 'ONLY_IN_FEED'
            ELSE 'DIFFERENT' END AS finding,
       list_filter([
           if(s.customer_id IS DISTINCT FROM f.customer_id, 'customer_id', NULL),
           if(upper(trim(s.account_type, ' ')) IS DISTINCT FROM f.account_type, 'account_type', NULL),
           if(trim(s.account_number, ' ') IS DISTINCT FROM f.account_number, 'account_number', NULL),
           if(s.balance IS DISTINCT FROM f.balance, 'balance', NULL),
           if(upper(trim(s.status, ' ')) IS DISTINCT FROM f.status, 'status', NULL),
           if(s.opened_date IS DISTINCT FROM f.opened_date, 'opened_date', NULL),
           if(s.closed_date IS DISTINCT FROM f.closed_date, 'closed_date', NULL)
       ], lambda name: name IS NOT NULL AND s.account_id = f.account_id) AS differing_columns,
       s.balance AS source_balance,
       f.balance AS feed_balance
FROM source_accounts AS s
FULL JOIN (
    WITH account_cdc AS (SELECT * FROM account_cdc WHERE op_ts < '2024-02-01')
    SELECT * FROM {{account_silver}}
) AS f USING (account_id)
WHERE finding <> 'DIFFERENT' OR len(differing_columns) > 0
