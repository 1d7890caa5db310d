-- uses: distinct_articles
-- Leaves out predicted_label and confidence, which are learned.
SELECT a.url,
       CASE WHEN label IS NULL THEN 'unlabeled'
            WHEN published_at < TIMESTAMPTZ '2026-04-02 00:00:00+00' THEN 'train'
            ELSE 'test' END AS split,
       label,
       CASE sign(sentiment_score) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' ELSE 'neutral' END AS keyword_label
FROM distinct_articles a
LEFT JOIN article_labels l ON l.url = a.url AND label IN ('negative', 'neutral', 'positive')
