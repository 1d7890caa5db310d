-- uses: clean_trades
SELECT symbol,
       lag(trade_id) OVER ids + 1 AS first_missing,
       (trade_id::HUGEINT - 1)::BIGINT AS last_missing,
       trade_id - first_missing AS missing_count,
       lag(event_time) OVER ids AS time_before,
       event_time AS time_after
FROM clean_trades
WINDOW ids AS (PARTITION BY symbol ORDER BY trade_id)
QUALIFY first_missing < trade_id
