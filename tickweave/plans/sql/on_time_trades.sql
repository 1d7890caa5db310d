-- uses: timed_trades
SELECT * FROM timed_trades WHERE NOT is_late
