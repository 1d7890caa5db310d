-- uses: news_feed_publish
SELECT title, description, try_cast(published_at AS TIMESTAMPTZ) AS published_at
FROM news_feed_publish
WHERE regexp_full_match(news_feed_publish.published_at, '[\d-]+T[\d:.]+(Z|[+-][\d:]+)')
