-- Each requested login name mapped to the lowest id holding it exactly.
WITH names AS (
    SELECT username, min(user_id) AS user_id FROM users WHERE username IS NOT NULL GROUP BY username
)
SELECT DISTINCT f.username, n.user_id, n.user_id IS NOT NULL AS found
FROM feed_requests f LEFT JOIN names n USING (username)
WHERE f.username IS NOT NULL
