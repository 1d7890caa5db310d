-- uses: topic_messages
WITH documented AS (
    SELECT 'trades_topic' AS topic,
           unnest(['symbol', 'price', 'quantity', 'trade_id', 'event_time', 'ingestion_time', 'source']) AS field
    UNION ALL
    SELECT 'news_topic', unnest(['title', 'description', 'url', 'source', 'published_at', 'ingestion_time'])
    UNION ALL
    SELECT 'fred_topic', unnest(['series_id', 'series_name', 'date', 'value', 'source', 'ingestion_time'])
), seen AS (
    SELECT topic, appended_at, e.key AS field,
           CASE WHEN e.type = 'VARCHAR' THEN 'string'
                WHEN e.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(e.type) END AS json_type
    FROM topic_messages, json_each(m) e
    QUALIFY row_number() OVER (PARTITION BY topic, partition_id, record_offset, e.key ORDER BY e.id DESC) = 1
    UNION ALL
    SELECT topic, appended_at, '', 'unreadable' FROM topic_messages WHERE m IS NULL
)
SELECT s.topic, s.field, json_type,
       count(*) AS record_count, min(appended_at) AS first_seen, max(appended_at) AS last_seen,
       bool_or(d.field IS NOT NULL) AND json_type IN (
           'null', if(s.field IN ('price', 'quantity', 'trade_id', 'value'), 'number', 'string')
       ) AS expected
FROM seen s
LEFT JOIN documented d ON d.topic = s.topic AND d.field = s.field
GROUP BY 1, 2, 3
