-- uses: topic_messages
SELECT partition_id, record_offset,
       m->>'series_id' AS series_id,
       m->>'series_name' AS series_name,
       m->>'date' AS date,
       try_cast((m->'value')::VARCHAR AS DOUBLE) AS value,
       m->>'source' AS source,
       m->>'ingestion_time' AS ingestion_time,
       event_ts
FROM topic_messages
WHERE topic = 'fred_topic'
