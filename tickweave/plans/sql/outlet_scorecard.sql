-- uses: distinct_articles
WITH stories AS (
    SELECT *, coalesce(nullif(source, ''), 'unknown') AS outlet,
           regexp_extract_all(lower(title), '[\p{L}\p{Nd}]+') AS headline
    FROM distinct_articles
    WHERE published_at IS NOT NULL
)
SELECT outlet, count(*) AS article_count, sum(deliveries)::BIGINT AS delivery_count,
       avg(sentiment_score) AS avg_sentiment,
       median((epoch_us(ingestion_time) - epoch_us(published_at)) / 1e6) AS median_delay_seconds,
       count(*) FILTER (len(headline) > 0 AND EXISTS (
           SELECT 1
           FROM stories other
           WHERE other.headline = s.headline AND other.outlet <> s.outlet
             AND other.published_at < s.published_at AND other.published_at >= s.published_at - INTERVAL 24 HOUR
       )) AS follower_count
FROM stories s
GROUP BY outlet
