-- Stored articles that detail requests asked for.
SELECT news_id, category, content, click_count FROM news
WHERE news_id IN (SELECT news_id FROM detail_requests)
