-- Each record's value as a JSON object, else null, with the instant in its topic's time field.
WITH objects AS (
    SELECT *,
           CASE WHEN json_valid(msg_value) AND regexp_matches(msg_value, '^\s*\{') THEN msg_value::JSON END AS m
    FROM topic_records
), timed AS (
    SELECT *,
           CASE topic WHEN 'trades_topic' THEN m->>'event_time'
                      WHEN 'news_topic' THEN m->>'published_at'
                      ELSE m->>'ingestion_time' END AS time_text,
           '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)' AS time_pattern
    FROM objects
)
SELECT *,
       CASE WHEN regexp_full_match(time_text, time_pattern) THEN try_cast(time_text AS TIMESTAMPTZ) END AS event_ts
FROM timed
