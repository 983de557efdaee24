-- Stored state with valid clicks applied: insert 'click' or upgrade 'none'.
WITH clicked AS (SELECT DISTINCT user_id, news_id FROM feedback WHERE user_id IS NOT NULL AND news_id IS NOT NULL AND news_id >= 0 AND action IN ('click', 'like', 'hate') AND action = 'click')
SELECT coalesce(c.user_id, i.user_id) AS user_id, coalesce(c.news_id, i.news_id) AS news_id,
       CASE WHEN c.user_id IS NOT NULL AND (i.user_id IS NULL OR i.react = 'none') THEN 'click'
            ELSE i.react END AS react
FROM clicked c FULL OUTER JOIN interactions i ON i.user_id = c.user_id AND i.news_id = c.news_id
