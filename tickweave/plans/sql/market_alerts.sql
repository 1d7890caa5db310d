-- uses: bars_with_news
SELECT symbol, window_start, avg_price, trade_count, volatility, sentiment_score, sample_headline,
       CASE WHEN volatility >= 0.015 AND abs(sentiment_score) >= 2 THEN 'both'
            WHEN volatility >= 0.015 THEN 'volatility'
            ELSE 'sentiment' END AS cause
FROM bars_with_news
WHERE volatility >= 0.015 OR abs(sentiment_score) >= 2
