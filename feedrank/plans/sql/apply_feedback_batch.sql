-- New click totals and like/hate counts after folding the whole log.
WITH valid AS (SELECT DISTINCT * FROM feedback WHERE user_id IS NOT NULL AND news_id IS NOT NULL AND news_id >= 0 AND action IN ('click', 'like', 'hate')),
candidates AS (
    SELECT user_id, news_id, react,
           CASE WHEN react IN ('like', 'hate') THEN 3 WHEN react = 'click' THEN 1
                WHEN react = 'none' THEN 0 ELSE 2 END AS priority,
           0 AS is_event, NULL::TIMESTAMPTZ AS received_at, NULL::BIGINT AS event_id
    FROM interactions
    UNION ALL
    SELECT user_id, news_id, action, CASE WHEN action = 'click' THEN 1 ELSE 3 END,
           1, received_at, event_id
    FROM valid
),
merged AS (
    SELECT user_id, news_id, react FROM candidates
    QUALIFY row_number() OVER (PARTITION BY user_id, news_id
        ORDER BY priority DESC, is_event DESC, received_at DESC NULLS LAST, event_id DESC NULLS LAST) = 1
),
clicks AS (
    SELECT news_id, count(DISTINCT event_id) AS new_clicks
    FROM valid WHERE action = 'click' GROUP BY news_id
),
tally AS (
    SELECT news_id, count(*) FILTER (WHERE react = 'like') AS like_count,
           count(*) FILTER (WHERE react = 'hate') AS hate_count
    FROM merged GROUP BY news_id
)
SELECT n.news_id, coalesce(n.click_count, 0) + coalesce(c.new_clicks, 0) AS click_count,
       coalesce(t.like_count, 0) AS like_count, coalesce(t.hate_count, 0) AS hate_count
FROM news n LEFT JOIN clicks c USING (news_id) LEFT JOIN tally t USING (news_id)
