-- uses: topic_observations as observations, topic_observations as series_catalog, macro_snapshots
SELECT * FROM macro_snapshots
