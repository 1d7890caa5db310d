-- uses: first_deliveries
WITH daily AS (
    SELECT day, term, count(DISTINCT url) AS article_count
    FROM (
        SELECT url, published_at::DATE AS day, unnest(regexp_extract_all(lower(title), '[\p{L}\p{Nd}]+')) AS term
        FROM first_deliveries
    )
    WHERE day IS NOT NULL AND length(term) >= 3
    GROUP BY 1, 2
), lifted AS (
    SELECT d.*, coalesce(sum(p.article_count), 0)::BIGINT AS prior_count,
           7 * d.article_count / (prior_count + 7) AS lift
    FROM daily d
    LEFT JOIN daily p ON p.term = d.term AND d.day - p.day BETWEEN 1 AND 7
    WHERE d.article_count >= 3
    GROUP BY 1, 2, 3
)
SELECT *, row_number() OVER (PARTITION BY day ORDER BY lift DESC, article_count DESC, term)::INT AS place
FROM lifted
QUALIFY place <= 10
