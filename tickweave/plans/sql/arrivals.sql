SELECT *
FROM (
    SELECT 'trades' AS feed, event_time, ingestion_time, INTERVAL 1 MINUTE AS width, INTERVAL 2 MINUTE AS allowance
    FROM trades
    UNION ALL
    SELECT 'articles', published_at, ingestion_time, INTERVAL 5 MINUTE, INTERVAL 10 MINUTE FROM articles
)
WHERE event_time IS NOT NULL AND ingestion_time IS NOT NULL
