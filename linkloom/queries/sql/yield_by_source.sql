SELECT source_name, kind, count(page) AS extractions, count(*) FILTER (is_linked) AS linked,
    count(DISTINCT page) AS page_count, count(DISTINCT page) FILTER (is_linked) AS linked_pages,
    linked / nullif(count(page), 0) AS link_yield
FROM (
    SELECT source_name, kind, page, is_linked FROM judged_extractions
    UNION ALL
    SELECT source_name, 'all', page, is_linked
    FROM judged_extractions FULL JOIN source_registry USING (source_name)
) GROUP BY source_name, kind
