-- uses: arrivals
SELECT feed, ingestion_time::DATE AS day,
       count(*) AS row_count,
       count(*) FILTER (front > event_time) AS out_of_order_count,
       count(*) FILTER (time_bucket(width, event_time) + width <= front - allowance) AS dropped_count,
       max(greatest(epoch_us(front) - epoch_us(event_time), 0)) / 1e6 AS max_lateness_seconds
FROM (
    SELECT *, max(event_time) OVER (
        PARTITION BY feed ORDER BY epoch_us(ingestion_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS front
    FROM arrivals
)
GROUP BY 1, 2
