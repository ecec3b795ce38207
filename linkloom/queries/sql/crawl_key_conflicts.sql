SELECT source_key, crawl_key, count(*) AS record_count, count(DISTINCT ad_id) AS ad_count,
    count(DISTINCT url) AS url_count,
    bool_or(ad_id IS NULL) AND bool_or(ad_id IS NOT NULL) AS both_lanes
FROM records WHERE source_key IS NOT NULL AND crawl_key IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
