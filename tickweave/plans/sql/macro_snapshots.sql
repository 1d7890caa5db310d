-- uses: macro_daily
WITH shortest AS (
    SELECT day, series_id, macro_value AS v,
           list_filter(
               list_transform(range(1, 17), lambda digits: printf('%.' || digits || 'e', macro_value)),
               lambda attempt: attempt::DOUBLE = macro_value
           )[1] AS scientific
    FROM macro_daily
    WHERE series_id IN (SELECT series_id FROM series_catalog)
), spelled AS (
    SELECT day, series_id,
           CASE WHEN v = 0 OR (abs(v) >= 0.001 AND abs(v) < 1e7) THEN v::VARCHAR
                ELSE regexp_replace(scientific, 'e\+?(-?)0*', 'E\1') END AS spelling
    FROM shortest
)
SELECT day::TIMESTAMPTZ AS window_start,
       (day + 1)::TIMESTAMPTZ AS window_end,
       '{' || string_agg(
           to_json(series_id) || ':' || coalesce('"' || spelling || '"', 'null'), ',' ORDER BY series_id
       ) || '}' AS macro_snapshot,
       count(*) AS series_count
FROM spelled
GROUP BY day
