-- uses: first_deliveries
SELECT row_number() OVER (ORDER BY published_at DESC, url)::INT AS place,
       url, title, description, source, published_at
FROM first_deliveries
WHERE published_at IS NOT NULL
QUALIFY place <= 5
