-- uses: decode_macro
SELECT series_id, series_name,
       CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001' THEN try_cast(date AS DATE) END AS date,
       value, source, event_ts AS ingestion_time
FROM decode_macro
