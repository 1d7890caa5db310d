-- uses: minute_candles, news_windows
WITH summed AS (
    SELECT symbol, time_bucket(INTERVAL 5 MINUTE, window_start) AS started, sum(log_return) AS move
    FROM minute_candles
    WHERE log_return IS NOT NULL
    GROUP BY 1, 2
)
SELECT symbol, lag_minutes::INT AS lag_minutes, count(*) AS pair_count,
       CASE WHEN min(move) < max(move) AND min(sentiment_score) < max(sentiment_score)
            THEN corr(move, sentiment_score) END AS correlation
FROM (SELECT *, unnest(range(-30, 31, 5)) AS lag_minutes FROM summed)
JOIN news_windows ON window_start = started - to_minutes(lag_minutes)
GROUP BY 1, 2
HAVING count(*) >= 5
