-- uses: clean_trades
WITH sized AS (
    SELECT event_time::DATE AS day, coalesce(sector, 'unknown') AS sector, symbol, price * quantity AS size
    FROM clean_trades
    LEFT JOIN instruments USING (symbol)
), levels AS (
    SELECT day, 'symbol' AS level, sector, symbol, count(*) AS trade_count, sum(size) AS turnover
    FROM sized
    GROUP BY day, sector, symbol
    UNION ALL
    SELECT day, 'sector', sector, NULL, count(*), sum(size) FROM sized GROUP BY day, sector
    UNION ALL
    SELECT day, 'market', NULL, NULL, count(*), sum(size) FROM sized GROUP BY day
)
SELECT *, turnover / sum(turnover) OVER (PARTITION BY day, level) AS market_share FROM levels
