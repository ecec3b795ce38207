SELECT source_key, crawl_key, ad_id, url, crawled_at, delivered_on FROM records
