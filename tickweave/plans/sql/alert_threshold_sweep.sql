-- uses: bars_with_news
SELECT v AS volatility_threshold, s AS sentiment_threshold,
       count(window_start) AS alert_count,
       count(*) FILTER (volatility >= v AND abs(sentiment_score) >= s) AS both_count,
       count(DISTINCT symbol) AS symbol_count,
       count(window_start) / (SELECT nullif(count(*), 0) FROM bars_with_news) AS alert_rate
FROM unnest([0.005, 0.01, 0.015, 0.02, 0.03]::DOUBLE[]) volatilities(v)
CROSS JOIN unnest([1, 1.5, 2, 2.5, 3]::DOUBLE[]) sentiments(s)
LEFT JOIN bars_with_news ON volatility >= v OR abs(sentiment_score) >= s
GROUP BY v, s
