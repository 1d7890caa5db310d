-- uses: trade_bars, distinct_articles, macro_readings
WITH ends AS (
    SELECT DISTINCT window_end FROM trade_bars
), news AS (
    SELECT window_end, count(url) AS news_count, avg(sentiment_score) AS sentiment_score
    FROM ends
    LEFT JOIN distinct_articles
           ON ingestion_time >= window_end - INTERVAL 30 MINUTE AND ingestion_time < window_end
    GROUP BY 1
), known AS (
    SELECT window_end, list_order, c.series_id, last(value ORDER BY date, ingestion_time) AS value
    FROM ends
    CROSS JOIN series_catalog c
    LEFT JOIN macro_readings r ON r.series_id = c.series_id AND r.ingestion_time < window_end
    GROUP BY 1, 2, 3
), listed AS (
    SELECT window_end, list(value ORDER BY list_order, series_id) AS macro_values FROM known GROUP BY 1
)
SELECT b.symbol, b.window_start, b.avg_price, b.volatility, news_count, sentiment_score,
       coalesce(macro_values, []) AS macro_values, later.volatility AS next_volatility
FROM trade_bars b
JOIN news USING (window_end)
LEFT JOIN listed USING (window_end)
LEFT JOIN trade_bars later ON later.symbol IS NOT DISTINCT FROM b.symbol AND later.window_start = b.window_end
