WITH customer_cdc AS {{customer_bronze_raw}},
     account_cdc AS {{account_bronze_raw}},
     transaction_cdc AS {{transaction_bronze_raw}}
SELECT * FROM {{transaction_analytics}}
