-- uses: inspected_polls
WITH listed AS (
    SELECT poll_id, received_at, unnest(json_extract(response, '$.articles[*]'))->>'url' AS url
    FROM inspected_polls
    WHERE reason IS NULL
), first_sightings AS (
    SELECT poll_id
    FROM listed
    WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY received_at, poll_id) = 1
), counted AS (
    SELECT received_at, (SELECT count(*) FROM first_sightings s WHERE s.poll_id = p.poll_id) AS fresh
    FROM news_polls p
)
SELECT date_trunc('hour', received_at) AS hour_start,
       count(*) AS poll_count,
       sum(fresh)::BIGINT AS new_articles,
       count(*) FILTER (fresh = 0) AS idle_polls,
       count(*) FILTER (fresh >= 5) AS overflowing_polls
FROM counted
GROUP BY 1
