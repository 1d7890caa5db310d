-- uses: clean_trades as stored, typed_trades as trades, clean_trades as increment
WITH merged AS (
    SELECT s.*, false AS inserted, i.trade_id IS NOT NULL AS replayed
    FROM stored s
    LEFT JOIN increment i ON i.symbol = s.symbol AND i.trade_id = s.trade_id
    UNION ALL
    SELECT *, true, false FROM increment ANTI JOIN stored USING (symbol, trade_id)
)
SELECT symbol, event_time::DATE AS day,
       count(*) AS trade_count,
       count(*) FILTER (inserted) AS inserted_count,
       count(*) FILTER (replayed) AS replayed_count,
       sum(quantity) AS total_quantity
FROM merged
GROUP BY 1, 2
