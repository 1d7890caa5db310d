SELECT series_id, c.series_name, date, value, source, ingestion_time
FROM observations
JOIN series_catalog c USING (series_id)
WHERE date >= DATE '2026-01-01'
