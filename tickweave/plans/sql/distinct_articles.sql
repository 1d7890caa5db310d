-- uses: worded_articles
SELECT url, title, description, source, published_at, ingestion_time, sentiment_score, deliveries
FROM worded_articles
