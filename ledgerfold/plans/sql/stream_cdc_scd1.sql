SELECT * EXCLUDE (_rescued_data, cdc_timestamp) FROM {{account_silver}}
