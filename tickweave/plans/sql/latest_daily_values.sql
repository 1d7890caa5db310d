SELECT ingestion_time::DATE AS day,
       series_id,
       last(value ORDER BY date NULLS FIRST, ingestion_time, value) FILTER (isfinite(value)) AS macro_value
FROM observations
WHERE series_id IS NOT NULL AND ingestion_time IS NOT NULL
GROUP BY 1, 2
