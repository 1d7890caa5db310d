-- uses: decode_news
SELECT title, description, url, source, event_ts AS published_at,
       CASE WHEN regexp_full_match(ingestion_time, '[\d-]+T[\d:.]+(Z|[+-][\d:]+)')
            THEN try_cast(ingestion_time AS TIMESTAMPTZ) END AS ingestion_time
FROM decode_news
