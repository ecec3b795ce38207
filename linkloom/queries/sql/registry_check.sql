SELECT source_id, source_name, times,
    CASE
        WHEN source_id IS NULL OR coalesce(source_name, '') = '' THEN 'incomplete'
        WHEN EXISTS (FROM source_registry r
            WHERE r.source_id = p.source_id AND r.source_name = p.source_name) THEN 'known'
        WHEN source_id IN (SELECT source_id FROM source_registry) THEN 'id_taken'
        WHEN source_name IN (SELECT source_name FROM source_registry) THEN 'name_taken'
        WHEN EXISTS (FROM registry_proposals o
            WHERE o.source_id IS NOT NULL AND o.source_name != ''
                AND (o.source_id = p.source_id) != (o.source_name = p.source_name)) THEN 'ambiguous'
        ELSE 'accepted'
    END AS verdict
FROM (SELECT source_id, source_name, count(*) AS times FROM registry_proposals GROUP BY ALL) p
