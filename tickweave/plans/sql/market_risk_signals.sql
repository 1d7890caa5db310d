-- uses: bars_with_news
SELECT *, rank() OVER (PARTITION BY day ORDER BY alert_count DESC)::INT AS risk_rank
FROM (
    SELECT symbol, window_start::DATE AS day, count(*) AS bar_count, sum(trade_count)::BIGINT AS trade_count,
           avg(volatility) AS avg_volatility, max(volatility) AS max_volatility,
           count(*) FILTER (volatility >= 0.015) AS volatility_alerts,
           count(*) FILTER (abs(sentiment_score) >= 2) AS sentiment_alerts,
           count(*) FILTER (volatility >= 0.015 OR abs(sentiment_score) >= 2) AS alert_count
    FROM bars_with_news
    WHERE symbol IS NOT NULL
    GROUP BY 1, 2
)
