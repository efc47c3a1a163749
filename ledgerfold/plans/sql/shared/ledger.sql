-- The cleaned transaction inserts, with their lineage.
SELECT * FROM {{transaction_bronze_clean}} WHERE op_type = 'I'
