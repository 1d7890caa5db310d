-- uses: inspected_fetches, fetched_entries
SELECT series_id, series_name, date, value
FROM fetched_entries
WHERE fetch_id IN (
    SELECT last(fetch_id ORDER BY received_at, fetch_id)
    FROM inspected_fetches
    WHERE reason IS NULL
    GROUP BY series_id
)
