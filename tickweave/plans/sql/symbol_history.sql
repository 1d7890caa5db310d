-- uses: bars_with_news
SELECT row_number() OVER (ORDER BY window_start DESC)::INT AS place,
       symbol, window_start, avg_price, volatility, sentiment_score, sample_headline
FROM bars_with_news
WHERE symbol = 'BTCUSDT'
QUALIFY place <= 100
