WITH complete AS (
    SELECT DISTINCT * FROM registry_proposals WHERE source_id IS NOT NULL AND source_name != ''
), accepted AS (
    SELECT source_id AS new_id, source_name FROM complete p
    WHERE source_id NOT IN (SELECT source_id FROM source_registry)
        AND source_name NOT IN (SELECT source_name FROM source_registry)
        AND (SELECT count(*) FROM complete o
            WHERE o.source_id = p.source_id OR o.source_name = p.source_name) = 1
), earlier AS (
    SELECT source_name, count(ad_id) AS success_before FROM joined GROUP BY ALL
)
SELECT source_name, coalesce(source_id, new_id) AS source_id, new_id IS NOT NULL AS newly_known,
    success_before, count(ad_id) AS success_rows, count(*) - count(ad_id) AS fail_rows
FROM extractions e
JOIN earlier USING (source_name)
LEFT JOIN accepted USING (source_name)
LEFT JOIN records r
    ON r.source_key = coalesce('n:' || new_id, e.source_key) AND r.crawl_key = e.crawl_key
GROUP BY ALL
