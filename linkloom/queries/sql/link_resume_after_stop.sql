SELECT kind, source_name, lane, count(*) AS row_count, count(DISTINCT page) AS page_count,
    count(DISTINCT ad_id) AS ad_count
FROM joined GROUP BY ALL
