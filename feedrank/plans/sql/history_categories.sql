-- Stored reactions on known articles with the article's category.
SELECT i.user_id, i.news_id, i.react, n.category FROM interactions i JOIN news n USING (news_id)
