-- Stored reaction rows with an odd value or a dangling reference.
WITH flagged AS (
    SELECT user_id, news_id, react,
           react IS NULL OR react NOT IN ('like', 'hate', 'click', 'none') AS bad_react,
           NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = i.user_id) AS unknown_user,
           NOT EXISTS (SELECT 1 FROM news n WHERE n.news_id = i.news_id) AS unknown_news
    FROM interactions i
)
SELECT * FROM flagged WHERE bad_react OR unknown_user OR unknown_news
