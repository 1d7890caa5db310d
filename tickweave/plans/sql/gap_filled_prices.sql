-- uses: minute_candles
SELECT symbol, c.window_start + to_minutes(age) AS window_start,
       arg_min(close_price, age) AS close_price,
       sum(if(age = 0, volume, 0)) AS volume,
       min(age)::INT AS age_minutes
FROM (SELECT *, unnest(range(60)) AS age FROM minute_candles) c
GROUP BY 1, 2
