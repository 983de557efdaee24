-- Share of the readers who started in a week that were active in each week since.
WITH activity AS (
    SELECT user_id, ts FROM feedback
    WHERE news_id >= 0 AND action IN ('click', 'like', 'hate')
    UNION ALL SELECT user_id, ts FROM page_views
),
weeks AS (SELECT DISTINCT user_id, date_trunc('week', ts)::DATE AS week FROM activity WHERE user_id IS NOT NULL AND ts IS NOT NULL),
starts AS (SELECT user_id, min(week) AS start_week FROM weeks GROUP BY user_id),
sizes AS (SELECT start_week, count(*) AS readers FROM starts GROUP BY start_week),
grid AS (
    SELECT start_week, readers, unnest(range(0, ((SELECT max(week) FROM weeks) - start_week) // 7 + 1)) AS weeks_later FROM sizes
),
active AS (SELECT start_week, (week - start_week) // 7 AS weeks_later, count(*) AS n FROM weeks JOIN starts USING (user_id) GROUP BY ALL)
SELECT start_week, weeks_later, readers, coalesce(n, 0) AS active, coalesce(n, 0) / readers AS share
FROM grid LEFT JOIN active USING (start_week, weeks_later)
