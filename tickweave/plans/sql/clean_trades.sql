WITH valid AS (
    SELECT translate(trim(symbol, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS symbol,
           trade_id, price, quantity, event_time, ingestion_time
    FROM trades
    WHERE trim(symbol, ' ') <> '' AND trade_id IS NOT NULL AND event_time IS NOT NULL
      AND isfinite(price) AND price > 0 AND isfinite(quantity) AND quantity > 0
)
SELECT *, count(*) OVER (PARTITION BY symbol, trade_id) AS deliveries
FROM valid
QUALIFY row_number() OVER (
    PARTITION BY symbol, trade_id ORDER BY ingestion_time NULLS LAST, event_time, price, quantity
) = 1
