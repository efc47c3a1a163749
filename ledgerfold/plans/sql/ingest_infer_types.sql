SELECT name AS field_name,
       CASE WHEN bool_and(known = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(known IN ('BIGINT', 'UBIGINT')) AND count(try_cast(text AS BIGINT)) = count(text) THEN 'bigint'
            WHEN bool_and(known IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(known = 'OBJECT') THEN 'struct'
            WHEN bool_and(known = 'ARRAY') THEN 'array'
            ELSE 'string' END AS inferred_type,
       count(known) AS value_count
FROM (SELECT *, nullif(kind, 'NULL') AS known FROM {{json_values}} WHERE feed = 'customers')
GROUP BY name
