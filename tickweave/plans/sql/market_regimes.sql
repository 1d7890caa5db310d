-- uses: hourly_candles
-- Leaves out regime, which is learned.
SELECT symbol, hour_start, ln(close_price / open_price) AS log_change, ln(high_price / low_price) AS log_range,
       ln(turnover) AS log_turnover
FROM hourly_candles
