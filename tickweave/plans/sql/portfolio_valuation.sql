-- uses: clean_trades
WITH days AS (
    SELECT DISTINCT event_time::DATE AS day, (event_time::DATE + 1)::TIMESTAMPTZ AS day_end FROM clean_trades
), prices AS (
    SELECT symbol, day, last(price ORDER BY event_time, trade_id) AS price
    FROM clean_trades
    JOIN days ON event_time < day_end
    GROUP BY 1, 2
)
SELECT portfolio_id, day, count(*) AS lot_count, count(*) - count(price) AS unpriced_lots,
       coalesce(sum(quantity * price), 0) AS net_value, coalesce(sum(abs(quantity * price)), 0) AS gross_value
FROM holdings
JOIN days ON opened_at < day_end AND (closed_at IS NULL OR closed_at >= day_end)
LEFT JOIN prices USING (symbol, day)
WHERE isfinite(quantity)
GROUP BY 1, 2
