-- Feed requests and distinct resolved users per UTC day and requested page.
WITH names AS (
    SELECT username, min(user_id) AS user_id FROM users WHERE username IS NOT NULL GROUP BY username
)
SELECT CAST(timezone('UTC', f.ts) AS DATE) AS day, CAST(coalesce(f.page, 1) AS INTEGER) AS page,
       count(*) AS requests, count(DISTINCT n.user_id) AS users
FROM feed_requests f LEFT JOIN names n USING (username)
GROUP BY 1, 2
