-- uses: clean_trades, macro_readings
SELECT symbol, day, c.series_id, close_price,
       max(date) AS observation_date, last(value ORDER BY date, ingestion_time) AS macro_value
FROM (
    SELECT symbol, event_time::DATE AS day, last(price ORDER BY event_time, trade_id) AS close_price
    FROM clean_trades
    GROUP BY 1, 2
)
CROSS JOIN series_catalog c
LEFT JOIN macro_readings r ON r.series_id = c.series_id AND r.ingestion_time::DATE <= day
GROUP BY 1, 2, 3, 4
