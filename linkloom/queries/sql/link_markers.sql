SELECT kind, source_name, crawl_id, ad_id, url, if(ad_id IS NULL, 'fail', 'success') AS lane
FROM markers LEFT JOIN records USING (source_key, crawl_key)
