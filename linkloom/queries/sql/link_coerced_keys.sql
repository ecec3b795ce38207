WITH lenient AS (
    SELECT *, [
        if(regexp_full_match(half, 's:[[:space:]]*[+-]?[0-9]+[[:space:]]*'),
            'n:' || try_cast(regexp_extract(half, '-?[0-9]+') AS HUGEINT), half)
        FOR half IN [source_key, crawl_key]
    ] AS halves
    FROM records
)
SELECT kind, source_name, crawl_id, payload, ad_id, url,
    if(ad_id IS NULL, 'fail', 'success') AS lane,
    coalesce(r.source_key != e.source_key OR r.crawl_key != e.crawl_key, false) AS coerced
FROM extractions e LEFT JOIN lenient r ON halves[1] = e.source_key AND halves[2] = e.crawl_key
