SELECT url, title, description, source, published_at, ingestion_time
FROM articles
WHERE url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY ingestion_time, published_at, title, description, source) = 1
