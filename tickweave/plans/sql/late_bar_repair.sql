-- uses: trade_bars as repaired, on_time_trades as trades, trade_bars as stored
SELECT r.* EXCLUDE (price_stddev),
       late_count,
       CASE WHEN s.trade_count IS NULL THEN 'insert' ELSE 'update' END AS action,
       s.volatility AS volatility_before
FROM repaired r
JOIN (
    SELECT symbol, date_trunc('minute', event_time) AS window_start, count(*) AS late_count
    FROM timed_trades
    WHERE is_late
    GROUP BY 1, 2
) l ON l.symbol IS NOT DISTINCT FROM r.symbol AND l.window_start = r.window_start
LEFT JOIN stored s ON s.symbol IS NOT DISTINCT FROM r.symbol AND s.window_start = r.window_start
