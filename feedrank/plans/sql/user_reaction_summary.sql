-- Each user's stored reactions counted by exact value.
SELECT u.user_id,
       count(i.user_id) FILTER (WHERE i.react = 'like') AS likes,
       count(i.user_id) FILTER (WHERE i.react = 'hate') AS hates,
       count(i.user_id) FILTER (WHERE i.react = 'click') AS clicks,
       count(i.user_id) FILTER (WHERE i.react = 'none') AS nones,
       count(i.user_id) FILTER (WHERE i.react IS NULL OR i.react NOT IN ('like', 'hate', 'click', 'none')) AS other
FROM users u LEFT JOIN interactions i USING (user_id)
GROUP BY u.user_id
