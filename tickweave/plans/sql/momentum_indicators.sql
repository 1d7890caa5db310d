-- uses: minute_candles
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT symbol, window_start, close_price,
           row_number() OVER history AS n, close_price - lag(close_price) OVER history AS move
    FROM minute_candles
    WINDOW history AS (PARTITION BY symbol ORDER BY window_start)
), smoothed AS (
    SELECT symbol, window_start, close_price, n,
           close_price AS ema_fast, close_price AS ema_slow, NULL::DOUBLE AS gain, NULL::DOUBLE AS loss
    FROM numbered
    WHERE n = 1
    UNION ALL
    SELECT c.symbol, c.window_start, c.close_price, c.n,
           2 / 13 * c.close_price + 11 / 13 * ema_fast,
           2 / 27 * c.close_price + 25 / 27 * ema_slow,
           coalesce(greatest(move, 0) / 14 + 13 / 14 * gain, greatest(move, 0)),
           coalesce(greatest(-move, 0) / 14 + 13 / 14 * loss, greatest(-move, 0))
    FROM smoothed s
    JOIN numbered c ON c.symbol = s.symbol AND c.n = s.n + 1
)
SELECT symbol, window_start, close_price, ema_fast, ema_slow,
       CASE WHEN n <= 14 THEN NULL WHEN gain + loss = 0 THEN 50 ELSE 100 * gain / (gain + loss) END AS rsi
FROM smoothed
