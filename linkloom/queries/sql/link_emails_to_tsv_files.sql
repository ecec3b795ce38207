SELECT lane, row_key, ad_id, nullif(source_name, '') AS source_name,
    nullif(crawl_id, '') AS crawl_id, nullif(payload, '') AS payload
FROM joined WHERE kind = 'email'
