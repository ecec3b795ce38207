WITH names AS (
    SELECT source_name, source_id, count(DISTINCT crawl_id) AS page_count
    FROM extractions GROUP BY ALL
), best AS (
    SELECT source_name, r.source_key[3:] AS best_source_id, count(DISTINCT crawl_key) AS shared
    FROM extractions JOIN records r USING (crawl_key)
    WHERE r.source_key LIKE 'n:%' GROUP BY source_name, r.source_key
    QUALIFY row_number() OVER (
        PARTITION BY source_name ORDER BY shared DESC, best_source_id::HUGEINT
    ) = 1
)
SELECT source_name, page_count, best_source_id, coalesce(shared, 0) AS shared_ids,
    best_source_id = source_id::VARCHAR AS agrees
FROM names LEFT JOIN best USING (source_name)
