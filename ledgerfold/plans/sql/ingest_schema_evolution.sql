SELECT feed, name AS column_name,
       if(min(file_arrived_at) < '2024-04-01', 1, 2) AS added_in_run,
       count(text) AS filled_rows,
       any_value(lines) - count(text) AS empty_rows
FROM {{json_values}}
JOIN (SELECT feed, count(*) AS lines FROM {{json_lines}} GROUP BY feed) USING (feed)
WHERE NOT is_declared
GROUP BY feed, name
