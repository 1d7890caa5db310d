-- uses: clean_trades as trades, first_deliveries as articles, latest_daily_values as macro_daily
-- uses: market_intelligence
SELECT * FROM market_intelligence
