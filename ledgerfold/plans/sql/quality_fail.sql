SELECT _file_name AS file_name,
       count(*) AS row_count,
       count(*) FILTER (candidate AND op_ts IS NULL) AS missing_timestamps,
       count(*) FILTER (candidate AND op_type <> 'D' AND DATE '2024-06-30' - date_of_birth < 6570) AS minors,
       missing_timestamps = 0 AND minors = 0 AS accepted,
       if(accepted, count(*) FILTER (candidate), 0) AS published_rows
FROM (
    SELECT *, op_type IN ('I', 'U', 'D') AND contains(email, '@')
              AND (op_type = 'D' OR date_of_birth <= DATE '2024-06-30') AS candidate
    FROM customer_backfill
)
GROUP BY _file_name
