SELECT contact, count(DISTINCT page) AS page_count, count(DISTINCT source_name) AS source_count,
    coalesce(list(DISTINCT ad_id ORDER BY ad_id) FILTER (ad_id IS NOT NULL), []) AS ad_ids,
    min(extracted_at) AS first_seen, max(extracted_at) AS last_seen
FROM mentions LEFT JOIN records USING (source_key, crawl_key)
GROUP BY contact
