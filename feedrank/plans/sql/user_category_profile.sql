-- Each user's liked articles per category and their share.
WITH liked AS (
    SELECT i.user_id, n.category, count(*) AS liked
    FROM interactions i JOIN news n USING (news_id)
    WHERE i.react = 'like' AND n.category IS NOT NULL
    GROUP BY 1, 2
)
SELECT user_id, category, liked, CAST(liked / sum(liked) OVER (PARTITION BY user_id) AS DOUBLE) AS share
FROM liked
