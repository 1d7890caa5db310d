-- uses: macro_csv_export
SELECT row_number() OVER (ORDER BY c.list_order, t.series_id, t.date, t.value)::INT AS place, t.*
FROM macro_csv_export t
LEFT JOIN series_catalog c ON c.series_id = t.series_id
QUALIFY place <= 20
