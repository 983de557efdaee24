-- The detail card for every logged article view.
WITH tally AS (
    SELECT news_id, count(*) FILTER (WHERE react = 'like') AS like_count,
           count(*) FILTER (WHERE react = 'hate') AS hate_count
    FROM interactions GROUP BY news_id
)
SELECT d.request_id, d.news_id, n.news_id IS NOT NULL AS found, n.category AS title, n.category, n.content,
       CASE WHEN n.news_id IS NOT NULL THEN coalesce(n.click_count, 0) END AS click_count,
       CASE WHEN n.news_id IS NOT NULL THEN coalesce(t.like_count, 0) END AS like_count,
       CASE WHEN n.news_id IS NOT NULL THEN coalesce(t.hate_count, 0) END AS hate_count,
       n.news_id IS NOT NULL AND coalesce(i.react = 'like', false) AS liked,
       n.news_id IS NOT NULL AND coalesce(i.react = 'hate', false) AS hated
FROM detail_requests d
LEFT JOIN news n USING (news_id)
LEFT JOIN tally t ON t.news_id = d.news_id
LEFT JOIN interactions i ON i.user_id = d.user_id AND i.news_id = d.news_id
