-- uses: minute_candles
SELECT symbol_a, symbol_b, count(*) AS minute_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN covar_pop(x, y) / var_pop(x) END AS beta
FROM (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, a.log_return AS x, b.log_return AS y
    FROM minute_candles a
    JOIN minute_candles b ON a.window_start = b.window_start AND a.symbol < b.symbol
)
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY 1, 2
HAVING count(*) >= 10
