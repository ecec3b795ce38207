WITH numbered_pages AS (
    SELECT source_name, crawl_id::HUGEINT AS number, count(DISTINCT line_id) AS extractions,
        bool_or(matched) AS matched
    FROM joined WHERE source_id IS NOT NULL AND id_is_integer GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY source_name ORDER BY number)
        - row_number() OVER (PARTITION BY source_name, matched ORDER BY number) AS run
    FROM numbered_pages
)
SELECT source_name, min(number)::VARCHAR AS first_crawl_id, max(number)::VARCHAR AS last_crawl_id,
    count(*) AS page_count, sum(extractions)::BIGINT AS extractions
FROM runs WHERE NOT matched GROUP BY source_name, run
