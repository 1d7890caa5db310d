-- uses: inspected_fetches, fetched_entries
SELECT fetch_id, series_id, received_at, payload, NULL::VARCHAR AS date, NULL::VARCHAR AS value_text, reason
FROM inspected_fetches
WHERE reason IS NOT NULL
UNION ALL
SELECT fetch_id, series_id, received_at, NULL, date_text, value_text,
       CASE WHEN value_text = '.' THEN 'missing_value' ELSE 'bad_value' END
FROM fetched_entries
WHERE value IS NULL
