-- Cards of each user's first six unseen popular articles.
WITH tally AS (
    SELECT news_id, count(*) FILTER (WHERE react = 'like') AS like_count,
           count(*) FILTER (WHERE react = 'hate') AS hate_count
    FROM interactions GROUP BY news_id
),
scores AS (
    SELECT n.news_id, coalesce(n.click_count, 0) AS click_count, coalesce(t.like_count, 0) AS like_count,
           CAST(0.5 * coalesce(n.click_count, 0) + 0.5 * coalesce(t.like_count, 0) AS DOUBLE) AS popularity
    FROM news n LEFT JOIN tally t USING (news_id)
),
top AS (
    SELECT news_id, popularity, CAST(row_number() OVER (ORDER BY popularity DESC, news_id) AS INTEGER) AS rank
    FROM scores QUALIFY rank <= 50
),
popular AS (
    SELECT u.user_id, t.news_id, t.popularity AS score,
           CAST(row_number() OVER (PARTITION BY u.user_id ORDER BY t.rank) AS INTEGER) AS rank
    FROM users u CROSS JOIN top t
    WHERE u.user_id IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM interactions i WHERE i.user_id = u.user_id AND i.news_id = t.news_id)
)
SELECT p.user_id, p.rank, p.news_id, n.category,
       CASE WHEN n.content IS NULL THEN '' WHEN length(n.content) > 100 THEN substring(n.content, 1, 100) || '...'
            ELSE n.content END AS preview,
       coalesce(n.click_count, 0) AS click_count, coalesce(t.like_count, 0) AS like_count,
       coalesce(t.hate_count, 0) AS hate_count, false AS liked, false AS hated
FROM popular p JOIN news n USING (news_id) LEFT JOIN tally t ON t.news_id = p.news_id
WHERE p.rank <= 6
