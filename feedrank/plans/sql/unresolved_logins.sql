-- Feed requests per UTC day with unresolved names and invalid pages.
WITH names AS (
    SELECT username, min(user_id) AS user_id FROM users WHERE username IS NOT NULL GROUP BY username
)
SELECT CAST(timezone('UTC', f.ts) AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE n.user_id IS NULL) AS unresolved,
       count(*) FILTER (WHERE coalesce(f.page, 1) < 1) AS bad_page
FROM feed_requests f LEFT JOIN names n USING (username)
GROUP BY 1
