SELECT *, coalesce(ingestion_time > date_trunc('minute', event_time) + INTERVAL 3 MINUTE, false) AS is_late
FROM trades
