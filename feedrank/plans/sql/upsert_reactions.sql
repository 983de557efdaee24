-- Stored state with valid likes and hates applied, latest wins.
WITH valid AS (SELECT DISTINCT * FROM feedback WHERE user_id IS NOT NULL AND news_id IS NOT NULL AND news_id >= 0 AND action IN ('click', 'like', 'hate') AND action IN ('like', 'hate')),
latest AS (
    SELECT user_id, news_id, action FROM valid
    QUALIFY row_number() OVER (PARTITION BY user_id, news_id ORDER BY received_at DESC, event_id DESC) = 1
)
SELECT coalesce(l.user_id, i.user_id) AS user_id, coalesce(l.news_id, i.news_id) AS news_id,
       CASE WHEN l.user_id IS NOT NULL THEN l.action ELSE i.react END AS react
FROM latest l FULL OUTER JOIN interactions i ON i.user_id = l.user_id AND i.news_id = l.news_id
