-- uses: lexicon, worded_articles
WITH hits AS (
    SELECT DISTINCT url, term, word, polarity
    FROM (SELECT url, unnest(words) AS word FROM worded_articles)
    JOIN lexicon ON contains(word, term)
)
SELECT term, word, polarity, count(*) AS article_count,
       count(*) / (SELECT count(DISTINCT url) FROM hits every WHERE every.term = hits.term) AS share
FROM hits
GROUP BY 1, 2, 3
