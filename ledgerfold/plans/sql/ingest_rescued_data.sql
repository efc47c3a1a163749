SELECT feed, reason, field_name,
       count(*) AS line_count, count(DISTINCT file_name) AS file_count, min(arrived_at) AS first_arrived_at
FROM (
    SELECT feed, 'MALFORMED' AS reason, '' AS field_name, file_name, arrived_at FROM {{json_lines}} WHERE doc IS NULL
    UNION ALL
    SELECT feed, if(is_declared, 'UNFIT', 'UNDECLARED'), name, file_name, arrived_at
    FROM {{json_values}}
    WHERE text IS NOT NULL AND NOT (is_declared AND fits)
)
GROUP BY ALL
