-- Pairs whose reaction the feedback log inserts or changes.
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
)
SELECT m.user_id, m.news_id, i.user_id IS NULL AS inserted, i.react AS old_react, m.react AS new_react
FROM merged m LEFT JOIN interactions i ON i.user_id = m.user_id AND i.news_id = m.news_id
WHERE i.user_id IS NULL OR m.react IS DISTINCT FROM i.react
