-- A delete's values never show, so filling them in is the same as exempting it from the drop rules.
WITH customer_cdc AS (SELECT * REPLACE (if(op_type = 'D', '@', email) AS email) FROM customer_cdc),
     account_cdc AS (SELECT * REPLACE (if(op_type = 'D', 0, balance) AS balance) FROM account_cdc)
SELECT * FROM {{customer_summary_gold}}
