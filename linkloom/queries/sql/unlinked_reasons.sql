WITH unlinked AS (
    SELECT source_name, source_id, crawl_id, source_key, crawl_key,
        count(DISTINCT line_id) AS extractions, bool_or(matched) AS matched
    FROM joined GROUP BY ALL HAVING count(ad_id) = 0
), lenient AS (
    SELECT [
        if(regexp_full_match(half, 's:[[:space:]]*[+-]?[0-9]+[[:space:]]*'),
            'n:' || try_cast(regexp_extract(half, '-?[0-9]+') AS HUGEINT), half)
        FOR half IN [source_key, crawl_key]
    ] AS halves
    FROM records WHERE source_key IS NOT NULL AND crawl_key IS NOT NULL
)
SELECT source_name, crawl_id,
    CASE
        WHEN matched THEN 'no_ad_id'
        WHEN source_id IS NULL THEN 'unknown_source'
        WHEN [source_key, crawl_key] IN (SELECT halves FROM lenient) THEN 'quoted_key'
        WHEN source_key IN (SELECT source_key FROM records WHERE crawl_key IS NOT NULL)
            THEN 'page_not_crawled'
        ELSE 'source_not_crawled'
    END AS reason,
    extractions
FROM unlinked
