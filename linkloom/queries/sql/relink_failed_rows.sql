WITH later AS (
    SELECT source_key, crawl_key, ad_id, url, 'fail' AS lane
    FROM all_records WHERE crawl = 2 AND ad_id IS NOT NULL
)
SELECT kind, source_name, crawl_id, payload,
    coalesce(later.ad_id, joined.ad_id) AS ad_id,
    if(later.ad_id IS NULL, joined.url, later.url) AS url,
    if(later.ad_id IS NULL, joined.lane, 'success') AS lane,
    if(later.ad_id IS NULL, 1, 2) AS attempt
FROM joined LEFT JOIN later USING (source_key, crawl_key, lane)
