-- uses: trade_feed_publish
SELECT symbol, price, quantity, event_time::TIMESTAMPTZ AS event_time FROM trade_feed_publish
