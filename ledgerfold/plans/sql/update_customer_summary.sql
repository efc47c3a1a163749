SELECT * FROM {{customer_summary_gold}}
UNION ALL BY NAME
SELECT * FROM {{active_customers}}
