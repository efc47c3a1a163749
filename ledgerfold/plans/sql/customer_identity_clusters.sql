WITH RECURSIVE versions AS (
    SELECT customer_id, email, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM {{customer_silver}}
), contacts AS (
    SELECT customer_id, email AS contact FROM versions
    UNION SELECT customer_id, digits FROM versions WHERE length(digits) >= 7
), spokes AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY contact) AS hub FROM contacts
), links AS (
    SELECT customer_id AS one, hub AS other FROM spokes UNION SELECT hub, customer_id FROM spokes
), reachable(customer_id, start) AS (
    SELECT customer_id, customer_id FROM contacts
    UNION
    SELECT other, start FROM reachable JOIN links ON one = customer_id WHERE other > start
)
SELECT customer_id, min(start) AS cluster_id, count(*) OVER (PARTITION BY min(start)) AS cluster_size
FROM reachable
GROUP BY customer_id
