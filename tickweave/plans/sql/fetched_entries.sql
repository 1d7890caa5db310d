-- uses: inspected_fetches
WITH texts AS (
    SELECT fetch_id, series_id, received_at, entry->>'date' AS date_text, entry->>'value' AS value_text
    FROM (SELECT *, unnest(json_extract(response, '$.observations[*]')) AS entry FROM inspected_fetches)
)
SELECT texts.*,
       coalesce(series_name, series_id) AS series_name,
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') AND date_text >= '0001'
            THEN try_cast(date_text AS DATE) END AS date,
       CASE WHEN regexp_full_match(value_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(value_text AS DOUBLE)) THEN try_cast(value_text AS DOUBLE) END AS value
FROM texts
LEFT JOIN series_catalog USING (series_id)
