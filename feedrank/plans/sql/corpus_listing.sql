-- Files directly inside listed corpus folders, with the raw folder label.
SELECT path, regexp_extract(path, '([^/]*)/[^/]*$', 1) AS raw_category, length
FROM corpus_files
WHERE regexp_extract(path, '([^/]*)/[^/]*$', 1) IN (SELECT folder FROM corpus_folders WHERE listed)
