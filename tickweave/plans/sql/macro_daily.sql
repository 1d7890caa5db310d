SELECT ingestion_time::DATE AS day,
       series_id,
       first(value ORDER BY date NULLS LAST, ingestion_time, value) FILTER (isfinite(value)) AS macro_value,
       first(value ORDER BY date DESC NULLS LAST, ingestion_time DESC, value DESC)
           FILTER (isfinite(value)) AS latest_value,
       count(*) AS observation_count
FROM observations
WHERE series_id IS NOT NULL AND ingestion_time IS NOT NULL
GROUP BY 1, 2
