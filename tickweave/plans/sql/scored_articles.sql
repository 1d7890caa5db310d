-- uses: lexicon
SELECT *,
       regexp_extract_all(body, '[\p{L}\p{Nd}]+') AS words,
       (SELECT coalesce(sum(polarity), 0)::DOUBLE FROM lexicon WHERE contains(body, term)) AS sentiment_score
FROM (SELECT *, lower(concat_ws(' ', title, description)) AS body FROM articles)
