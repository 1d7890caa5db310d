-- uses apart: market_backfill, market_stream
WITH final AS (
    SELECT new.*, CASE WHEN old.window_start IS NULL THEN 'insert' ELSE 'update' END AS action
    FROM market_backfill new
    LEFT JOIN market_stream old ON old.window_start = new.window_start AND old.symbol IS NOT DISTINCT FROM new.symbol
    UNION ALL
    SELECT *, 'kept' FROM market_stream WHERE window_start::DATE NOT IN (SELECT window_start::DATE FROM market_backfill)
)
SELECT *,
       row_number() OVER (PARTITION BY coalesce(symbol, 'market') ORDER BY window_start DESC, symbol NULLS LAST) = 1
           AS is_cached
FROM final
