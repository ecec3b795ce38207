SELECT kind, source_name, crawl_id, payload, delivered_on, ad_id, row_key, lane FROM joined
