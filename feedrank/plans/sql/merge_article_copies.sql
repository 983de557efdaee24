-- One row per distinct text, with the clicks and reactions of all its copies.
WITH eligible AS (
    SELECT news_id, content FROM news
    WHERE content IS NOT NULL AND NOT regexp_full_match(content, '[\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')
),
kept AS (SELECT news_id, min(news_id) OVER (PARTITION BY content) AS kept_id FROM eligible),
members AS (SELECT n.news_id, coalesce(k.kept_id, n.news_id) AS kept_id, n.click_count FROM news n LEFT JOIN kept k USING (news_id)),
groups AS (SELECT kept_id, count(*) AS copies, coalesce(sum(click_count), 0)::BIGINT AS click_count FROM members GROUP BY kept_id),
reactions AS (
    SELECT kept_id, arg_max(coalesce(react, ''), (CASE WHEN react IN ('like', 'hate') THEN 3 WHEN react = 'click' THEN 1
                                                      WHEN react = 'none' THEN 0 ELSE 2 END)::HUGEINT * 10000000000 + i.news_id) AS react
    FROM interactions i JOIN members USING (news_id) GROUP BY user_id, kept_id
),
counts AS (SELECT kept_id, count(*) FILTER (react = 'like') AS likes, count(*) FILTER (react = 'hate') AS hates FROM reactions GROUP BY kept_id)
SELECT g.kept_id AS news_id, g.copies, n.category, g.click_count,
       coalesce(c.likes, 0) AS like_count, coalesce(c.hates, 0) AS hate_count
FROM groups g JOIN news n ON n.news_id = g.kept_id LEFT JOIN counts c USING (kept_id)
