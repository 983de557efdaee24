-- Each article's ten others most often liked by the same users.
WITH likes AS (
    SELECT user_id, news_id FROM interactions SEMI JOIN news USING (news_id) WHERE react = 'like'
),
totals AS (SELECT news_id, count(*) AS likes FROM likes GROUP BY news_id),
pairs AS (
    SELECT a.news_id, b.news_id AS other_id, count(*) AS common
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.news_id <> b.news_id GROUP BY ALL
),
scored AS (
    SELECT p.*, round(common / sqrt(a.likes * b.likes), 6) AS score
    FROM pairs p JOIN totals a ON a.news_id = p.news_id JOIN totals b ON b.news_id = p.other_id
)
SELECT news_id, other_id, common, score,
       row_number() OVER (PARTITION BY news_id ORDER BY score DESC, other_id)::INT AS rank
FROM scored QUALIFY rank <= 10
