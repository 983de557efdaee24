-- Consecutive like/hate switches per article, in arrival order.
WITH valid AS (SELECT DISTINCT * FROM feedback WHERE user_id IS NOT NULL AND news_id IS NOT NULL AND news_id >= 0 AND action IN ('click', 'like', 'hate') AND action IN ('like', 'hate')),
seq AS (
    SELECT news_id, action,
           lag(action) OVER (PARTITION BY user_id, news_id ORDER BY received_at, event_id) AS prev
    FROM valid
)
SELECT news_id,
       count(*) FILTER (WHERE prev = 'like' AND action = 'hate') AS like_to_hate,
       count(*) FILTER (WHERE prev = 'hate' AND action = 'like') AS hate_to_like
FROM seq GROUP BY news_id
HAVING like_to_hate > 0 OR hate_to_like > 0
