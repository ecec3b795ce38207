SELECT kind, source_name, source_id IS NOT NULL AS source_known, source_id, crawl_id,
    payload_values, ad_id, url, lane
FROM joined
