-- uses: minute_candles
SELECT symbol, window_start, close_price,
       avg(close_price) OVER recent AS moving_average,
       moving_average + 2 * stddev_samp(close_price) OVER recent AS upper_band,
       moving_average - 2 * stddev_samp(close_price) OVER recent AS lower_band,
       CASE WHEN min(close_price) OVER recent = max(close_price) OVER recent THEN 0
            WHEN close_price > upper_band THEN 1
            WHEN close_price < lower_band THEN -1
            ELSE 0 END AS breakout
FROM minute_candles
WINDOW recent AS (PARTITION BY symbol ORDER BY window_start ROWS 19 PRECEDING)
QUALIFY count(*) OVER recent = 20
