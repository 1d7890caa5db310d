-- uses: market_stream
-- Leaves out batch_id and processed_at, which depend on the run.
SELECT * FROM market_stream
