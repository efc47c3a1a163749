-- What each distinct piece of rescued data can give back, by field name and type.
WITH docs AS (
    SELECT _rescued_data, CASE WHEN json_valid(_rescued_data) THEN _rescued_data::JSON END AS doc
    FROM (SELECT _rescued_data FROM customer_cdc
          UNION SELECT _rescued_data FROM account_cdc
          UNION SELECT _rescued_data FROM transaction_cdc)
), texts AS (
    SELECT *, doc ->> ('/' || name) AS text, regexp_replace(text, '[$,]', '', 'g') AS digits
    FROM (SELECT *, unnest(list_distinct(json_keys(doc))) AS name FROM docs)
    WHERE json_type(doc, '/' || name) = 'VARCHAR'
)
SELECT _rescued_data,
       map(list(name), list(CASE WHEN regexp_full_match(digits, '-?\d+(\.\d\d?)?')
                                 THEN try_cast(digits AS DECIMAL(15, 2)) END)) AS money,
       map(list(name), list(CASE WHEN regexp_full_match(text, '\d\d/\d\d/\d{4}')
                                 THEN try_strptime(text, '%d/%m/%Y')::DATE END)) AS days,
       map(list(name), list(CASE WHEN regexp_full_match(text, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d')
                                 THEN try_strptime(text, '%d/%m/%Y %H:%M:%S') END)) AS times
FROM texts
GROUP BY _rescued_data
