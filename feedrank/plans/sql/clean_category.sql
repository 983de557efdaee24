-- Folder labels with every Unicode decimal digit removed.
SELECT folder, regexp_replace(folder, '\p{Nd}', '', 'g') AS category FROM corpus_folders
