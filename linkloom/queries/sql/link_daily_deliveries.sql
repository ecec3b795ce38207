SELECT e.delivered_on, kind, source_name, crawl_id, payload, ad_id, url,
    if(ad_id IS NULL, 'fail', 'success') AS lane
FROM extractions e
LEFT JOIN records r
    ON r.source_key = e.source_key AND r.crawl_key = e.crawl_key
    AND r.delivered_on <= e.delivered_on
