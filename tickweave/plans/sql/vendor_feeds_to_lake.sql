-- uses: published_trades as trades, published_articles as articles, published_observations as observations
-- uses: market_intelligence
SELECT *, coalesce(volatility >= 0.015 OR abs(sentiment_score) >= 2, false) AS is_alert FROM market_intelligence
