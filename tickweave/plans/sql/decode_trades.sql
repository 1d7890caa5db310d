-- uses: topic_messages
SELECT partition_id, record_offset,
       m->>'symbol' AS symbol,
       try_cast((m->'price')::VARCHAR AS DOUBLE) AS price,
       try_cast((m->'quantity')::VARCHAR AS DOUBLE) AS quantity,
       CASE WHEN json_type(m, '$.trade_id') LIKE '%BIGINT' THEN try_cast(m->>'trade_id' AS BIGINT) END AS trade_id,
       m->>'event_time' AS event_time,
       m->>'ingestion_time' AS ingestion_time,
       m->>'source' AS source,
       event_ts
FROM topic_messages
WHERE topic = 'trades_topic'
