-- uses: topic_articles as articles, news_windows
SELECT * FROM news_windows
