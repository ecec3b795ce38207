SELECT kind, source_name, crawl_id, payload, ad_id, row_key, lane
FROM joined WHERE contains(line, '(100) 555')
