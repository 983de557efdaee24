-- Dense ids in path order after the largest existing article id.
SELECT path, row_number() OVER (ORDER BY path) + (SELECT coalesce(max(news_id), 0) FROM news) AS news_id
FROM corpus_files
