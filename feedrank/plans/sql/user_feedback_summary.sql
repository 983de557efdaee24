-- Each user's valid feedback: events by action, distinct articles, first and last receipt.
WITH valid AS (
    SELECT DISTINCT * FROM feedback
    WHERE user_id IS NOT NULL AND news_id IS NOT NULL AND news_id >= 0 AND action IN ('click', 'like', 'hate')
)
SELECT user_id, count(*) AS events,
       count(*) FILTER (WHERE action = 'click') AS clicks,
       count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'hate') AS hates,
       count(DISTINCT news_id) AS articles, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM valid GROUP BY user_id
