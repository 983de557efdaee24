-- Articles whose non-blank text exactly repeats another article's.
WITH eligible AS (
    SELECT news_id, content FROM news
    WHERE content IS NOT NULL AND NOT regexp_full_match(content, '[\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')
),
groups AS (
    SELECT content, min(news_id) AS canonical_id, count(*) AS copies
    FROM eligible GROUP BY content HAVING count(*) >= 2
)
SELECT e.news_id, g.canonical_id, g.copies FROM eligible e JOIN groups g USING (content)
