SELECT source_name, crawl_id, count(*) AS extractions, min(delivered_on) AS waiting_since
FROM judged_extractions WHERE NOT is_linked GROUP BY ALL
