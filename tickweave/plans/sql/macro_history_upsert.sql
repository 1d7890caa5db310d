-- uses: fetched_entries
SELECT series_id, date, last(value ORDER BY seen, value) AS value, min(seen) AS first_seen, max(seen) AS last_seen
FROM (
    SELECT series_id, date, value, ingestion_time AS seen FROM observations
    UNION ALL
    SELECT series_id, date, value, received_at FROM fetched_entries
)
WHERE series_id IS NOT NULL AND date IS NOT NULL AND seen IS NOT NULL AND isfinite(value)
GROUP BY series_id, date
