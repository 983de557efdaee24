-- Text lengths in code points per category, with NULL and blank counts.
SELECT category, count(*) AS articles,
       count(*) FILTER (WHERE content IS NULL) AS null_contents,
       count(*) FILTER (WHERE regexp_full_match(content, '[\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')) AS blank_contents,
       CAST(min(length(content)) AS BIGINT) AS min_chars,
       CAST(max(length(content)) AS BIGINT) AS max_chars,
       CAST(avg(length(content)) AS DOUBLE) AS avg_chars
FROM news GROUP BY category
