SELECT * FROM trades WHERE lower(symbol) IN ('btcusdt', 'ethusdt', 'bnbusdt', 'solusdt', 'adausdt')
