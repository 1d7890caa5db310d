-- uses: decode_trades
SELECT symbol, price, quantity, event_ts AS event_time FROM decode_trades
