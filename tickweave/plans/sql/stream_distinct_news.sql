-- uses: topic_articles as articles, scored_articles
SELECT DISTINCT url, published_at AS event_ts, title, description, sentiment_score
FROM scored_articles
WHERE url IS NOT NULL AND published_at IS NOT NULL
