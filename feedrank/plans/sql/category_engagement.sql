-- Engagement per category: articles, stored clicks, current likes and hates, reacting users.
WITH per_category AS (
    SELECT category, count(*) AS articles, CAST(sum(coalesce(click_count, 0)) AS BIGINT) AS clicks
    FROM news GROUP BY category
),
reacted AS (
    SELECT n.category, count(*) FILTER (WHERE i.react = 'like') AS likes,
           count(*) FILTER (WHERE i.react = 'hate') AS hates, count(DISTINCT i.user_id) AS users
    FROM interactions i JOIN news n USING (news_id) GROUP BY n.category
)
SELECT p.category, p.articles, p.clicks, coalesce(r.likes, 0) AS likes,
       coalesce(r.hates, 0) AS hates, coalesce(r.users, 0) AS users
FROM per_category p LEFT JOIN reacted r ON p.category IS NOT DISTINCT FROM r.category
