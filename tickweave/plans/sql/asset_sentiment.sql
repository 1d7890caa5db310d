-- uses: asset_mentions
SELECT symbol, published_at::DATE AS day, count(*) AS article_count, avg(sentiment_score) AS avg_sentiment,
       count(*) FILTER (sentiment_score > 0) AS positive_count,
       count(*) FILTER (sentiment_score < 0) AS negative_count,
       count(DISTINCT source) AS outlet_count
FROM asset_mentions
GROUP BY 1, 2
