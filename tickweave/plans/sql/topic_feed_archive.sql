-- uses: typed_trades as trades, typed_articles as articles, typed_observations as observations
-- uses: feed_quality_report
SELECT * FROM feed_quality_report
