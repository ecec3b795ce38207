WITH RECURSIVE held AS (
    SELECT DISTINCT page, contact FROM mentions
), walks(page, hops, origin) AS (
    SELECT page, 0, page FROM markers WHERE kind = 'organized'
    UNION
    SELECT page, hops + 1, origin
    FROM (SELECT DISTINCT contact, hops, origin FROM walks JOIN held USING (page) WHERE hops < 3)
    JOIN held USING (contact)
)
SELECT DISTINCT ON (page)
    split_part(page, ':', 1) AS source_name, split_part(page, ':', 2) AS crawl_id, hops, origin
FROM walks ORDER BY page, hops, origin
