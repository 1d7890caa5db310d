-- uses: news_windows, distinct_articles
SELECT window_start, news_count, w.sentiment_score,
       count(url) AS distinct_count, avg(a.sentiment_score) AS distinct_sentiment,
       CASE (abs(w.sentiment_score) >= 2)::INT - (abs(coalesce(distinct_sentiment, 0)) >= 2)::INT
           WHEN 1 THEN 'false_alert' WHEN -1 THEN 'missed_alert' ELSE 'none' END AS effect
FROM news_windows w
LEFT JOIN distinct_articles a ON published_at >= window_start AND published_at < window_end
GROUP BY 1, 2, 3
