WITH checked AS (
    SELECT 'trades' AS feed, ingestion_time, unnest(map_entries(MAP {
        'no_symbol': coalesce(trim(symbol, ' '), '') = '',
        'no_trade_id': trade_id IS NULL,
        'bad_price': price IS NULL OR NOT isfinite(price) OR price <= 0,
        'bad_quantity': quantity IS NULL OR NOT isfinite(quantity) OR quantity <= 0,
        'no_time': event_time IS NULL,
        'future_time': event_time > ingestion_time
    })) AS outcome
    FROM trades
    UNION ALL
    SELECT 'articles', ingestion_time, unnest(map_entries(MAP {
        'no_url': coalesce(trim(url, ' '), '') = '',
        'no_title': coalesce(trim(title, ' '), '') = '',
        'no_source': coalesce(trim(source, ' '), '') = '',
        'no_time': published_at IS NULL,
        'future_time': published_at > ingestion_time
    }))
    FROM articles
    UNION ALL
    SELECT 'observations', ingestion_time, unnest(map_entries(MAP {
        'no_series': coalesce(trim(series_id, ' '), '') = '',
        'no_date': date IS NULL,
        'bad_value': value IS NULL OR NOT isfinite(value)
    }))
    FROM observations
)
SELECT feed, ingestion_time::DATE AS day, outcome.key AS rule,
       count(*) AS row_count, count(*) FILTER (outcome.value) AS failed_count
FROM checked
GROUP BY 1, 2, 3
