WITH sets AS (
    SELECT source_name, crawl_id, count(DISTINCT line_id) AS extractions,
        list(DISTINCT ad_id ORDER BY ad_id) FILTER (crawl = 1 AND ad_id IS NOT NULL) AS in_first,
        list(DISTINCT ad_id ORDER BY ad_id) FILTER (crawl = 2 AND ad_id IS NOT NULL) AS in_second
    FROM joined_per_crawl GROUP BY ALL
)
SELECT source_name,
    CASE
        WHEN in_first IS NULL AND in_second IS NULL THEN 'neither'
        WHEN in_second IS NULL THEN 'first_only'
        WHEN in_first IS NULL THEN 'second_only'
        WHEN in_first = in_second THEN 'same'
        ELSE 'different'
    END AS outcome,
    count(*) AS page_count, sum(extractions)::BIGINT AS extractions
FROM sets GROUP BY ALL
