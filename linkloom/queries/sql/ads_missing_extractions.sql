SELECT ad_id, min(url) AS url,
    coalesce(list(DISTINCT kind ORDER BY kind) FILTER (kind IS NOT NULL), []) AS kinds_found
FROM records LEFT JOIN extractions USING (source_key, crawl_key)
WHERE ad_id IS NOT NULL
GROUP BY ad_id HAVING NOT list_has_all(kinds_found, ['flag', 'service'])
