WITH calendar AS (
    SELECT unnest(generate_series(min(ingestion_time)::DATE, max(ingestion_time)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM observations
), missed AS (
    SELECT series_id, day, day - row_number() OVER (PARTITION BY series_id ORDER BY day)::INT AS run
    FROM series_catalog c, calendar
    WHERE NOT EXISTS (
        FROM observations o WHERE o.series_id = c.series_id AND o.ingestion_time::DATE = day AND isfinite(o.value)
    )
)
SELECT series_id, min(day) AS first_missing, max(day) AS last_missing, count(*)::INT AS missing_days
FROM missed
GROUP BY series_id, run
