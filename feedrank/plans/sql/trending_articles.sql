-- For each day the ten articles with the most clicks above the mean of their seven days before.
WITH clicks AS (
    SELECT DISTINCT event_id, news_id, CAST(timezone('UTC', ts::TIMESTAMPTZ) AS DATE) AS day
    FROM feedback SEMI JOIN news USING (news_id)
    WHERE action = 'click' AND user_id IS NOT NULL AND news_id >= 0 AND ts IS NOT NULL
),
daily AS (SELECT news_id, day, count(*) AS clicks FROM clicks GROUP BY ALL),
risen AS (
    SELECT d.news_id, d.day, d.clicks, coalesce(sum(b.clicks), 0) AS before
    FROM daily d LEFT JOIN daily b ON b.news_id = d.news_id AND b.day BETWEEN d.day - 7 AND d.day - 1
    GROUP BY ALL
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY 7 * clicks - before DESC, news_id)::INT AS rank,
       news_id, clicks, before / 7 AS usual, (7 * clicks - before) / 7 AS rise
FROM risen WHERE 7 * clicks > before QUALIFY rank <= 10
