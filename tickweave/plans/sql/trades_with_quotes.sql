-- uses: clean_trades, usable_quotes
SELECT t.symbol, trade_id, event_time, price, quote_time, bid_price, ask_price,
       CASE WHEN quote_time IS NULL THEN NULL
            WHEN price >= ask_price THEN 'buy'
            WHEN price <= bid_price THEN 'sell'
            ELSE 'inside' END AS side
FROM clean_trades t
LEFT JOIN usable_quotes q
       ON q.symbol = t.symbol AND quote_time BETWEEN event_time - INTERVAL 10 MINUTE AND event_time
QUALIFY row_number() OVER (PARTITION BY t.symbol, trade_id ORDER BY quote_time DESC, update_id DESC) = 1
