-- Stored click counters plus distinct valid click events.
WITH clicks AS (
    SELECT news_id, count(DISTINCT event_id) AS new_clicks
    FROM feedback WHERE user_id IS NOT NULL AND news_id IS NOT NULL AND news_id >= 0 AND action IN ('click', 'like', 'hate') AND action = 'click' GROUP BY news_id
)
SELECT n.news_id, coalesce(c.new_clicks, 0) AS new_clicks,
       coalesce(n.click_count, 0) + coalesce(c.new_clicks, 0) AS click_count
FROM news n LEFT JOIN clicks c USING (news_id)
