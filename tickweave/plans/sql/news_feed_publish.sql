-- uses: inspected_polls
-- Leaves out msg_value, whose spacing is free.
SELECT coalesce(nullif(article->>'$.source.name', ''), 'unknown') AS msg_key,
       article->>'title' AS title,
       article->>'description' AS description,
       article->>'url' AS url,
       article->>'$.source.name' AS source,
       article->>'publishedAt' AS published_at,
       replace(strftime(received_at, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS ingestion_time
FROM (
    SELECT received_at, unnest(json_extract(response, '$.articles[*]')) AS article
    FROM inspected_polls
    WHERE reason IS NULL
)
WHERE json_type(article) = 'OBJECT'
