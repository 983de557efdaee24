-- Users currently liking and hating each article.
WITH tally AS (
    SELECT news_id, count(*) FILTER (WHERE react = 'like') AS like_count,
           count(*) FILTER (WHERE react = 'hate') AS hate_count
    FROM interactions GROUP BY news_id
)
SELECT n.news_id, coalesce(t.like_count, 0) AS like_count, coalesce(t.hate_count, 0) AS hate_count
FROM news n LEFT JOIN tally t USING (news_id)
