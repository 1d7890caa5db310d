-- uses: trade_bars, news_windows
SELECT b.* EXCLUDE (price_stddev), n.sentiment_score, n.news_count, n.sample_headline
FROM trade_bars b
LEFT JOIN news_windows n ON n.window_start <= b.window_start AND b.window_start < n.window_end
