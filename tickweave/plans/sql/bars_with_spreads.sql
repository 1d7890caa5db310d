-- uses: trade_bars, usable_quotes
WITH standing AS (
    SELECT symbol, quote_time AS since,
           least(
               lead(quote_time) OVER (PARTITION BY symbol ORDER BY quote_time, update_id),
               quote_time + INTERVAL 10 MINUTE
           ) AS until,
           10000 * (ask_price - bid_price) / ((ask_price + bid_price) / 2) AS spread
    FROM usable_quotes
), overlapping AS (
    SELECT b.symbol, window_start, volatility, spread,
           if(
               since IS NULL, 0, epoch_us(least(until, window_end)) - epoch_us(greatest(since, window_start))
           ) AS stood
    FROM trade_bars b
    LEFT JOIN standing q ON q.symbol = b.symbol AND since < window_end AND until > window_start
)
SELECT symbol, window_start, volatility,
       sum(stood) / 1e6 AS quoted_seconds, sum(spread * stood) / nullif(sum(stood), 0) AS spread_bps
FROM overlapping
GROUP BY 1, 2, 3
