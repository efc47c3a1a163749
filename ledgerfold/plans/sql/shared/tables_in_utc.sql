-- The tables of an extract, with their instants as plain UTC timestamps.
WITH customer_cdc AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(created_date)) AS created_date,
        make_timestamp(epoch_us(updated_date)) AS updated_date,
        make_timestamp(epoch_us(op_ts)) AS op_ts,
        make_timestamp(epoch_us(source_ts)) AS source_ts,
        make_timestamp(epoch_us(_load_timestamp)) AS _load_timestamp)
    FROM customer_cdc
), account_cdc AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(op_ts)) AS op_ts,
        make_timestamp(epoch_us(source_ts)) AS source_ts,
        make_timestamp(epoch_us(_load_timestamp)) AS _load_timestamp)
    FROM account_cdc
), transaction_cdc AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(transaction_date)) AS transaction_date,
        make_timestamp(epoch_us(op_ts)) AS op_ts,
        make_timestamp(epoch_us(source_ts)) AS source_ts,
        make_timestamp(epoch_us(_load_timestamp)) AS _load_timestamp)
    FROM transaction_cdc
), source_customers AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(created_date)) AS created_date,
        make_timestamp(epoch_us(updated_date)) AS updated_date)
    FROM source_customers
), source_transactions AS (
    SELECT * REPLACE (make_timestamp(epoch_us(transaction_date)) AS transaction_date)
    FROM source_transactions
)
