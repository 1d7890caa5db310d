-- uses: clean_trades
SELECT symbol, date_trunc('hour', event_time) AS hour_start,
       first(price ORDER BY event_time, trade_id) AS open_price,
       last(price ORDER BY event_time, trade_id) AS close_price,
       max(price) AS high_price,
       min(price) AS low_price,
       close_price / open_price - 1 AS price_change,
       sum(price * quantity) AS turnover
FROM clean_trades
GROUP BY 1, 2
