-- Non-empty corpus files whose bytes repeat another file's.
WITH eligible AS (SELECT path, content FROM corpus_files WHERE length > 0),
groups AS (
    SELECT content, min(path) AS canonical_path, count(*) AS copies
    FROM eligible GROUP BY content HAVING count(*) >= 2
)
SELECT e.path, g.canonical_path, g.copies FROM eligible e JOIN groups g USING (content)
