SELECT kind, source_name, crawl_id, payload, ad_id, url, lane FROM joined
