-- Valid events per UTC day, article category and action.
WITH valid AS (SELECT DISTINCT * FROM feedback WHERE user_id IS NOT NULL AND news_id IS NOT NULL AND news_id >= 0 AND action IN ('click', 'like', 'hate'))
SELECT CAST(timezone('UTC', v.ts) AS DATE) AS day, n.category, v.action, count(*) AS events,
       count(DISTINCT v.user_id) AS users, count(DISTINCT v.news_id) AS articles
FROM valid v JOIN news n USING (news_id) WHERE v.ts IS NOT NULL GROUP BY 1, 2, 3
