-- Valid events per UTC day of action time and action.
WITH valid AS (SELECT DISTINCT * FROM feedback WHERE user_id IS NOT NULL AND news_id IS NOT NULL AND news_id >= 0 AND action IN ('click', 'like', 'hate'))
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, action, count(*) AS events,
       count(DISTINCT user_id) AS users, count(DISTINCT news_id) AS articles
FROM valid WHERE ts IS NOT NULL GROUP BY 1, 2
