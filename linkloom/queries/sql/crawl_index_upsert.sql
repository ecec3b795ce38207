-- Of two equal records the stored one wins, so a winner from the later crawl is a change.
SELECT source_key, crawl_key, ad_id, url, crawled_at,
    CASE
        WHEN min(crawl) OVER (PARTITION BY source_key, crawl_key) = 2 THEN 'inserted'
        WHEN crawl = 2 THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM all_records WHERE source_key IS NOT NULL AND crawl_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY source_key, crawl_key
    ORDER BY crawled_at DESC NULLS LAST, ad_id DESC NULLS LAST, url DESC NULLS LAST, crawl
) = 1
