-- uses: clean_trades
WITH candles AS (
    SELECT symbol, date_trunc('minute', event_time) AS window_start,
           first(price ORDER BY event_time, trade_id) AS open_price,
           max(price) AS high_price,
           min(price) AS low_price,
           last(price ORDER BY event_time, trade_id) AS close_price,
           sum(quantity) AS volume,
           sum(price * quantity) AS turnover,
           turnover / volume AS vwap,
           count(*) AS trade_count
    FROM clean_trades
    GROUP BY 1, 2
)
SELECT c.*, ln(c.close_price / p.close_price) AS log_return
FROM candles c
LEFT JOIN candles p ON p.symbol = c.symbol AND p.window_start = c.window_start - INTERVAL 1 MINUTE
