-- One row per line, with maps of its declared values that fit and its rescued data.
SELECT feed, file_name AS _file_name, file_arrived_at, texts, instants,
       if(doc IS NULL, body, unfit) AS _rescued_data,
       TIMESTAMP '2024-06-30 18:00:00' AS _load_timestamp
FROM {{json_lines}}
LEFT JOIN (
    SELECT feed, file_name, line_no,
           map(list(name), list(if(fits, text, NULL))) AS texts,
           map(list(name), list(if(fits, instant, NULL))) AS instants,
           '{' || string_agg(to_json(name) || ':' || to_json(text), ',' ORDER BY place) FILTER (NOT fits AND text IS NOT NULL)
               || '}' AS unfit
    FROM {{json_values}}
    WHERE is_declared
    GROUP BY ALL
) USING (feed, file_name, line_no)
