SELECT kind, source_name, crawl_id, payload, count(ad_id) OVER (PARTITION BY line_id) AS candidates,
    ad_id, url, crawled_at
FROM extractions
LEFT JOIN (SELECT * FROM records WHERE ad_id IS NOT NULL) USING (source_key, crawl_key)
QUALIFY row_number() OVER (
    PARTITION BY line_id
    ORDER BY crawled_at DESC NULLS LAST, ad_id DESC NULLS LAST, url DESC NULLS LAST
) = 1
