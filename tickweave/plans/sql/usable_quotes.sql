SELECT DISTINCT symbol, quote_time, update_id, bid_price, ask_price
FROM book_quotes
WHERE isfinite(bid_price) AND isfinite(ask_price) AND bid_price > 0 AND bid_price <= ask_price
