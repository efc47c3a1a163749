SELECT feed,
       lag(heard_at) OVER (PARTITION BY feed ORDER BY heard_at, ongoing) AS silent_from,
       heard_at AS silent_to,
       (epoch_us(silent_to) - epoch_us(silent_from)) // 1000000 AS silent_seconds,
       ongoing
FROM (
    SELECT feed, coalesce(op_ts, source_ts) AS heard_at, false AS ongoing FROM {{all_changes}}
    UNION ALL SELECT unnest(['customers', 'accounts', 'transactions']), TIMESTAMP '2024-06-30 18:00:00', true
)
WHERE heard_at <= TIMESTAMP '2024-06-30 18:00:00'
QUALIFY silent_to > silent_from + INTERVAL 4 HOUR OR ongoing AND silent_from IS NULL
