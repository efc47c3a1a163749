SELECT * EXCLUDE (cdc_timestamp) FROM {{customer_silver}}
