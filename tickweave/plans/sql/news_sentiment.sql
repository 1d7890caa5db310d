-- uses: scored_articles
SELECT url, title, published_at, ingestion_time, sentiment_score FROM scored_articles
