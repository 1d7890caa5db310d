-- uses: decode_news
SELECT url, title, description, event_ts AS published_at FROM decode_news
