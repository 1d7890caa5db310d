-- uses: macro_readings
WITH changed AS (
    SELECT *
    FROM macro_readings
    QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY series_id, date ORDER BY ingestion_time)
)
SELECT series_id, date, row_number() OVER versions::INT AS version, value, ingestion_time AS valid_from,
       lead(ingestion_time) OVER versions AS valid_to, value - lag(value) OVER versions AS change
FROM changed
WINDOW versions AS (PARTITION BY series_id, date ORDER BY ingestion_time)
