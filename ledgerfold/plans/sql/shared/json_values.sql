-- Every top-level value of every JSON object, and whether it fits its declared type.
WITH declared AS (
    SELECT feed, unnest(names || ['op_type', 'op_ts', 'source_ts']) AS name
    FROM (VALUES
        ('customers', ['customer_id', 'first_name', 'last_name', 'email', 'phone', 'address',
                       'date_of_birth', 'created_date', 'updated_date']),
        ('accounts', ['account_id', 'customer_id', 'account_type', 'account_number', 'balance',
                      'status', 'opened_date', 'closed_date']),
        ('transactions', ['transaction_id', 'account_id', 'transaction_type', 'amount',
                          'transaction_date', 'description', 'merchant', 'status'])
    ) AS feeds(feed, names)
), found AS (
    SELECT * EXCLUDE (doc, body), doc ->> ('/' || name) AS text, json_type(doc, '/' || name) AS kind
    FROM (SELECT *, unnest(json_keys(doc)) AS name, generate_subscripts(json_keys(doc), 1) AS place FROM {{json_lines}})
)
SELECT found.*,
       declared.name IS NOT NULL AS is_declared,
       CASE WHEN ends_with(name, '_id')
                THEN regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS BIGINT) IS NOT NULL
            WHEN name IN ('balance', 'amount')
                THEN regexp_full_match(text, '[+-]?\d+(\.\d\d?)?') AND try_cast(text AS DECIMAL(15, 2)) IS NOT NULL
            WHEN name IN ('date_of_birth', 'opened_date', 'closed_date')
                THEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND try_cast(text AS DATE) IS NOT NULL
            WHEN ends_with(name, '_date') OR ends_with(name, '_ts')
                THEN regexp_full_match(text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?')
                     AND try_cast(text AS TIMESTAMP) IS NOT NULL
            ELSE true END AS fits,
       make_timestamp(epoch_us(try_cast(
           text || if(regexp_matches(text, ':\d\d:\d\d(\.\d+)?$'), 'Z', '') AS TIMESTAMPTZ))) AS instant
FROM found LEFT JOIN declared USING (feed, name)
