-- uses: hourly_candles
SELECT hour_start, if(price_change > 0, 'gainer', 'loser') AS side,
       row_number() OVER (PARTITION BY hour_start, side ORDER BY abs(price_change) DESC, symbol)::INT AS place,
       symbol, price_change, turnover
FROM hourly_candles
WHERE price_change <> 0
QUALIFY place <= 5
