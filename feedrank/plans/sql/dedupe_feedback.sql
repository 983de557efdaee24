-- The feedback log with redelivered copies removed.
SELECT DISTINCT * FROM feedback
