SELECT source_name,
    row_number() OVER (PARTITION BY source_name ORDER BY count(DISTINCT ad_id) DESC, contact)::INT
        AS place,
    contact, count(DISTINCT ad_id) AS ad_count
FROM mentions JOIN records USING (source_key, crawl_key) WHERE ad_id IS NOT NULL
GROUP BY source_name, contact QUALIFY place <= 10
