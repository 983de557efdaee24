-- Each stored reaction as a rating.
SELECT user_id, news_id, react,
       CAST(CASE react WHEN 'like' THEN 1.0 WHEN 'hate' THEN -1.0 WHEN 'click' THEN 0.5 ELSE 0.0 END AS FLOAT) AS rating
FROM interactions
