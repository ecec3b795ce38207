SELECT kind, source_name, crawl_id, payload, extracted_at, ad_id, url, crawled_at,
    if(ad_id IS NULL, 'fail', 'success') AS lane
FROM extractions e
LEFT JOIN records r
    ON r.source_key = e.source_key AND r.crawl_key = e.crawl_key AND crawled_at <= extracted_at
QUALIFY row_number() OVER (
    PARTITION BY line_id
    ORDER BY crawled_at DESC NULLS LAST, ad_id DESC NULLS LAST, url DESC NULLS LAST
) = 1
