-- Views, distinct signed-in viewers and anonymous views per requested article.
SELECT d.news_id, count(*) AS views, count(DISTINCT d.user_id) AS viewers,
       count(*) FILTER (WHERE d.user_id IS NULL) AS anonymous,
       bool_or(n.news_id IS NOT NULL) AS known
FROM detail_requests d LEFT JOIN news n USING (news_id)
GROUP BY d.news_id
