-- uses: hourly_candles
WITH lots AS (
    SELECT portfolio_id, symbol, quantity * price AS exposure
    FROM holdings
    JOIN (SELECT symbol, arg_max(close_price, hour_start) AS price FROM hourly_candles GROUP BY 1) USING (symbol)
    WHERE closed_at IS NULL AND isfinite(quantity)
), losses AS (
    SELECT portfolio_id, sum(exposure) AS net_exposure, -sum(exposure * coalesce(price_change, 0)) AS loss
    FROM lots
    CROSS JOIN (SELECT DISTINCT hour_start FROM hourly_candles)
    LEFT JOIN hourly_candles USING (symbol, hour_start)
    GROUP BY portfolio_id, hour_start
)
SELECT portfolio_id, net_exposure, sorted[k] AS value_at_risk, list_avg(sorted[k:n]) AS expected_shortfall,
       sorted[n] AS worst_loss, n AS scenario_count
FROM (
    SELECT portfolio_id, any_value(net_exposure) AS net_exposure, list(loss ORDER BY loss) AS sorted,
           count(*) AS n, (95 * count(*) + 99) // 100 AS k
    FROM losses
    GROUP BY portfolio_id
)
