-- uses: topic_trades as trades, topic_articles as articles, topic_observations as observations
-- uses: topic_observations as series_catalog, market_intelligence
-- Leaves out batch_id and processed_at, which depend on the run.
SELECT * FROM market_intelligence
