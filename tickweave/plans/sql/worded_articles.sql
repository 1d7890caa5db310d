-- uses: scored_articles
-- The first delivery of each url with its words, score and number of deliveries.
SELECT *, count(*) OVER (PARTITION BY url) AS deliveries
FROM scored_articles
WHERE url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY ingestion_time, published_at, title, description, source) = 1
