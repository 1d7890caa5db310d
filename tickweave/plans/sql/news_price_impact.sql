-- uses: asset_mentions, clean_trades
SELECT url, m.symbol, published_at, sentiment_score,
       last(price ORDER BY event_time, trade_id) FILTER (event_time < published_at) AS price_before,
       last(price ORDER BY event_time, trade_id) FILTER (event_time >= published_at) AS price_after,
       price_after / price_before - 1 AS price_change,
       count(*) FILTER (event_time < published_at) AS trades_before,
       count(*) FILTER (event_time >= published_at) AS trades_after
FROM asset_mentions m
LEFT JOIN clean_trades t
       ON t.symbol = m.symbol
      AND event_time >= published_at - INTERVAL 5 MINUTE AND event_time < published_at + INTERVAL 5 MINUTE
GROUP BY 1, 2, 3, 4
