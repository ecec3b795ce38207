SELECT feed, delivered_on, reason, sha256(coalesce(line, '')) AS line_hash
FROM (
    SELECT kind AS feed, delivered_on, reason, line FROM checked_lines
    UNION ALL
    SELECT 'crawl', delivered_on, reason, line FROM checked_crawl WHERE crawl = 1
) WHERE reason IS NOT NULL
