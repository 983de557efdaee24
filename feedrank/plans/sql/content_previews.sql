-- The 100-code-point preview shown on feed cards.
SELECT news_id, CASE WHEN content IS NULL THEN ''
                     WHEN length(content) > 100 THEN substring(content, 1, 100) || '...'
                     ELSE content END AS preview
FROM news
