WITH keys AS (
    SELECT side, source_key, crawl_key, count(*) AS row_count
    FROM (
        SELECT 'extraction' AS side, source_key, crawl_key FROM extractions
        UNION ALL
        SELECT 'crawl', source_key, crawl_key FROM records
    ) WHERE source_key IS NOT NULL AND crawl_key IS NOT NULL GROUP BY ALL
)
SELECT *, (1 - row_count + sum(row_count) OVER (
    PARTITION BY side
    ORDER BY try_cast(regexp_replace(source_key, '^n:', '') AS HUGEINT) NULLS LAST, source_key,
        try_cast(regexp_replace(crawl_key, '^n:', '') AS HUGEINT) NULLS LAST, crawl_key
))::BIGINT AS first_position
FROM keys
