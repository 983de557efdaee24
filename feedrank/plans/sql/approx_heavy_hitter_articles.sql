-- Articles with at least 1% of all distinct valid clicks.
WITH clicks AS (
    SELECT news_id, count(DISTINCT event_id) AS clicks
    FROM feedback WHERE user_id IS NOT NULL AND news_id IS NOT NULL AND news_id >= 0 AND action IN ('click', 'like', 'hate') AND action = 'click' GROUP BY news_id
)
SELECT news_id, clicks, CAST(clicks / (SELECT sum(clicks) FROM clicks) AS DOUBLE) AS share
FROM clicks WHERE clicks / (SELECT sum(clicks) FROM clicks) >= 0.01
