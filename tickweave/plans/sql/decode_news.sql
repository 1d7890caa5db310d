-- uses: topic_messages
SELECT partition_id, record_offset,
       m->>'title' AS title,
       m->>'description' AS description,
       m->>'url' AS url,
       m->>'source' AS source,
       m->>'published_at' AS published_at,
       m->>'ingestion_time' AS ingestion_time,
       event_ts
FROM topic_messages
WHERE topic = 'news_topic'
