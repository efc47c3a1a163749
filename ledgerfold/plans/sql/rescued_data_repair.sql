WITH rescued AS (
    SELECT *, CASE WHEN json_valid(_rescued_data) THEN _rescued_data::JSON END AS doc FROM transaction_cdc
), texts AS (
    SELECT *,
           if(json_type(doc, '/amount') = 'VARCHAR', regexp_replace(doc ->> '/amount', '[$,]', '', 'g'), NULL) AS money,
           if(json_type(doc, '/transaction_date') = 'VARCHAR', doc ->> '/transaction_date', NULL) AS moment,
           if(json_type(doc, '/channel') = 'VARCHAR', doc ->> '/channel', NULL) AS channel
    FROM rescued
), recovered AS (
    SELECT *,
           CASE WHEN amount IS NULL AND regexp_full_match(money, '-?\d+(\.\d\d?)?')
                THEN try_cast(money AS DECIMAL(15, 2)) END AS new_amount,
           CASE WHEN transaction_date IS NULL AND regexp_full_match(moment, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d')
                THEN try_strptime(moment, '%d/%m/%Y %H:%M:%S') END AS new_date
    FROM texts
)
SELECT transaction_id, account_id, op_type, op_ts,
       coalesce(amount, new_amount) AS amount,
       coalesce(transaction_date, new_date) AS transaction_date,
       channel,
       new_amount IS NOT NULL AS amount_repaired,
       new_date IS NOT NULL AS date_repaired
FROM recovered
WHERE new_amount IS NOT NULL OR new_date IS NOT NULL OR channel IS NOT NULL
