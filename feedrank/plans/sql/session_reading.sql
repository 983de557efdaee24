-- Each browser session's device, length, feed pages, articles read and median time between feed pages.
WITH views AS (SELECT * FROM page_views WHERE session_id IS NOT NULL),
gaps AS (
    SELECT session_id, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY session_id ORDER BY ts) AS gap
    FROM views WHERE kind = 'feed'
),
medians AS (SELECT session_id, median(gap) / 1e6 AS feed_gap_s FROM gaps WHERE gap IS NOT NULL GROUP BY session_id),
firsts AS (
    SELECT session_id, nullif(lower(device), '') AS device FROM views
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ts, view_id) = 1
)
SELECT session_id, any_value(firsts.device) AS device, min(ts) AS started_at,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_s,
       count(*) FILTER (WHERE kind = 'feed') AS feed_pages,
       count(DISTINCT news_id) FILTER (WHERE kind = 'detail') AS reads, any_value(feed_gap_s) AS feed_gap_s
FROM views JOIN firsts USING (session_id) LEFT JOIN medians USING (session_id) GROUP BY session_id
