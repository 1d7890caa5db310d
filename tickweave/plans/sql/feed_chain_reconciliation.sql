-- uses: inspected_frames, news_feed_publish, fetched_entries
WITH stories AS (
    SELECT *, regexp_extract_all(lower(concat_ws(' ', title, description)), '[\p{L}\p{N}]+') AS words
    FROM news_feed_publish
), items AS (
    SELECT 'trades' AS feed, received_at, reason IS NULL AS valid,
           lower(symbol) IN ('btcusdt', 'ethusdt', 'bnbusdt', 'solusdt', 'adausdt') AS followed,
           try_cast(time_text AS BIGINT) / 1000 AS second, 60 AS width
    FROM inspected_frames
    UNION ALL
    SELECT 'news', ingestion_time::TIMESTAMPTZ, true,
           list_has_any(words, ['bitcoin', 'ethereum'])
               AND list_has_any(words, ['price', 'trading', 'market', 'volatility'])
               AND source IN ('Quillmere Wire', 'Tessary Journal', 'Orvane Markets', 'Brindlow Post', 'Kelvarra Times'),
           CASE WHEN regexp_full_match(published_at, '[\d-]+T[\d:.]+(Z|[+-][\d:]+)')
                THEN epoch(try_cast(published_at AS TIMESTAMPTZ)) END, 300
    FROM stories
    UNION ALL
    SELECT 'macro', received_at, value IS NOT NULL,
           series_id IN (SELECT series_id FROM series_catalog) AND date >= '2026-01-01', epoch(received_at), 86400
    FROM fetched_entries
), fates AS (
    SELECT *, valid AND coalesce(followed, false) AS published FROM items
), used_windows AS (
    SELECT DISTINCT widths.width, floor(second / widths.width) AS number
    FROM fates, (VALUES (60), (300), (86400)) AS widths(width)
    WHERE feed = 'trades' AND published
)
SELECT feed, received_at::DATE AS day, count(*) AS landed_count, count(*) FILTER (NOT valid) AS rejected_count,
       count(*) FILTER (valid AND NOT published) AS unchosen_count, count(*) FILTER (published) AS published_count,
       count(number) FILTER (published) AS used_count
FROM fates
LEFT JOIN used_windows ON used_windows.width = fates.width AND number = floor(second / fates.width)
GROUP BY ALL
