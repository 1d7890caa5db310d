-- uses: scored_articles
SELECT time_bucket(INTERVAL 5 MINUTE, published_at) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, published_at) + INTERVAL 5 MINUTE AS window_end,
       avg(sentiment_score) AS sentiment_score,
       count(*) AS news_count,
       first(title ORDER BY published_at, title) FILTER (title IS NOT NULL) AS sample_headline
FROM scored_articles
WHERE published_at IS NOT NULL
GROUP BY 1, 2
