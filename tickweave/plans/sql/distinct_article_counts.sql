-- The true counts that the query estimates.
WITH delivered AS (
    SELECT coalesce(nullif(source, ''), 'unknown') AS outlet, ingestion_time::DATE AS day, url
    FROM articles
    WHERE url IS NOT NULL AND ingestion_time IS NOT NULL
)
SELECT outlet, day, count(*) AS delivery_count, count(DISTINCT url) AS day_articles,
       (
           SELECT count(DISTINCT url) FROM delivered w WHERE w.outlet = d.outlet AND d.day - w.day BETWEEN 0 AND 6
       ) AS week_articles
FROM delivered d
GROUP BY outlet, day
