SELECT topic, appended_at::DATE AS day, partition_id,
       count(*) AS record_count,
       min(record_offset) AS first_offset,
       max(record_offset) AS last_offset,
       count(*) - count(msg_value) AS null_values,
       coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes
FROM topic_records
GROUP BY 1, 2, 3
