-- uses: fetched_entries
-- Leaves out msg_value, whose spacing is free.
SELECT series_id AS msg_key, series_id, series_name, date_text AS date, value, 'FRED' AS source,
       replace(strftime(received_at, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS ingestion_time
FROM fetched_entries
WHERE value IS NOT NULL
