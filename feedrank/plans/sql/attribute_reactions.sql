-- Every valid event with its user's latest page view up to then.
WITH events AS (
    SELECT DISTINCT event_id, user_id, ts, action FROM feedback
    WHERE user_id IS NOT NULL AND news_id >= 0 AND action IN ('click', 'like', 'hate') AND ts IS NOT NULL
),
latest AS (
    SELECT user_id, ts AS viewed_at, view_id, kind, page FROM page_views WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, ts ORDER BY view_id DESC) = 1
)
SELECT event_id, action, view_id, viewed_at, kind, page
FROM events ASOF LEFT JOIN latest ON events.user_id = latest.user_id AND events.ts >= latest.viewed_at
