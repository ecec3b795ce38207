SELECT DISTINCT contact, source_name, ad_id
FROM mentions JOIN records USING (source_key, crawl_key) WHERE ad_id IS NOT NULL
