-- uses: macro_feed_publish
SELECT series_id, date, value, ingestion_time::TIMESTAMPTZ AS ingestion_time FROM macro_feed_publish
