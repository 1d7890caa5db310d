-- uses: worded_articles
SELECT DISTINCT url, symbol, source, published_at, sentiment_score
FROM (SELECT *, unnest(words) AS word FROM worded_articles WHERE published_at IS NOT NULL)
JOIN (SELECT symbol, unnest([lower(asset_name), lower(base_asset)]) AS word FROM instruments) USING (word)
