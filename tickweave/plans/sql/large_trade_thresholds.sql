-- uses: clean_trades
-- In place of the approximate percentiles and what follows from them, sorted_values lists all sizes.
SELECT symbol, count(*) AS trade_count, sum(price * quantity) AS turnover,
       list(price * quantity ORDER BY price * quantity) AS sorted_values
FROM clean_trades
GROUP BY symbol
