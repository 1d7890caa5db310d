-- uses: macro_readings
SELECT *, lag(date) OVER periods AS previous_date, value - lag(value) OVER periods AS change,
       100 * change / nullif(abs(lag(value) OVER periods), 0) AS pct_change
FROM (SELECT series_id, date, arg_max(value, ingestion_time) AS value FROM macro_readings GROUP BY 1, 2)
WINDOW periods AS (PARTITION BY series_id ORDER BY date)
