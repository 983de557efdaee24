-- Exact login names held by two or more ids, with the id a login picks.
SELECT username, count(*) AS holders, min(user_id) AS chosen_id
FROM users WHERE username IS NOT NULL GROUP BY username HAVING count(*) >= 2
