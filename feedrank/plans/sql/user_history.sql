-- Pairs of known users and articles with any stored row.
SELECT DISTINCT i.user_id, i.news_id FROM interactions i
WHERE EXISTS (SELECT 1 FROM users u WHERE u.user_id = i.user_id)
