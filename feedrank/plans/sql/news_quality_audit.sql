-- Articles with a missing category, missing or blank text, or no click counter.
WITH flagged AS (
    SELECT news_id, category IS NULL AS no_category, content IS NULL AS no_content,
           coalesce(regexp_full_match(content, '[\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*'), false) AS blank_content,
           click_count IS NULL AS no_click_count
    FROM news
)
SELECT * FROM flagged WHERE no_category OR no_content OR blank_content OR no_click_count
