-- Article text capped at 500 code points, with its length.
SELECT news_id, substring(content, 1, 500) AS content, CAST(length(substring(content, 1, 500)) AS INTEGER) AS chars
FROM news
