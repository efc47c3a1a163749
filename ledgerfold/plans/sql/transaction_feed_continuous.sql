WITH transaction_cdc AS {{transaction_bronze_raw}}
SELECT * EXCLUDE (_rescued_data, cdc_timestamp) FROM {{transaction_silver}}
