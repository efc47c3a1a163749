SELECT * FROM {{account_silver}}
