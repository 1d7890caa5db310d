-- uses: arrivals
-- In place of the approximate percentiles, sorted_values lists all of the group's lags.
SELECT feed, date_trunc('hour', ingestion_time) AS hour_start,
       count(*) AS row_count, max(seconds) AS max_lag, list(seconds ORDER BY seconds) AS sorted_values
FROM (SELECT *, (epoch_us(ingestion_time) - epoch_us(event_time)) / 1e6 AS seconds FROM arrivals)
GROUP BY 1, 2
