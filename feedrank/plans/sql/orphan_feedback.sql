-- Valid events pointing at a missing user or article.
WITH valid AS (SELECT DISTINCT event_id, user_id, news_id, action FROM feedback WHERE user_id IS NOT NULL AND news_id IS NOT NULL AND news_id >= 0 AND action IN ('click', 'like', 'hate')),
flagged AS (
    SELECT *, NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = v.user_id) AS unknown_user,
              NOT EXISTS (SELECT 1 FROM news n WHERE n.news_id = v.news_id) AS unknown_news
    FROM valid v
)
SELECT * FROM flagged WHERE unknown_user OR unknown_news
