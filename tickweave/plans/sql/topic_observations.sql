-- uses: decode_macro
SELECT series_id, date, value, event_ts AS ingestion_time FROM decode_macro
