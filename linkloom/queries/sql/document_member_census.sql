WITH members AS (
    SELECT kind, lane, total, unnest(members, recursive := true)
    FROM (
        SELECT *, count(*) OVER (PARTITION BY kind, lane) AS total
        FROM document_parts WHERE crawl = 1
    )
)
SELECT kind, lane, name AS member, type AS json_type, count(*) AS doc_count,
    count(*) / total AS share
FROM members GROUP BY kind, lane, name, type, total
