-- uses: market_stream
-- Leaves out msg_value, which holds the run's stamps.
SELECT concat_ws('-', symbol, strftime(window_start, '%Y-%m-%d %H:%M:%S')) AS msg_key,
       symbol, window_start, avg_price, trade_count, volatility, sentiment_score, sample_headline, macro_snapshot
FROM market_stream
WHERE volatility >= 0.015 OR abs(sentiment_score) >= 2
