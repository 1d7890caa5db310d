SELECT series_id, date, ingestion_time, max(value) AS value
FROM observations
WHERE series_id IS NOT NULL AND date IS NOT NULL AND ingestion_time IS NOT NULL AND isfinite(value)
GROUP BY 1, 2, 3
