WITH RECURSIVE held AS (
    SELECT DISTINCT ad_id, unnest([
        CASE WHEN source_key IS NOT NULL AND crawl_key IS NOT NULL THEN [source_key, crawl_key] END,
        CASE WHEN url IS NOT NULL THEN [url] END
    ]) AS token
    FROM all_records WHERE ad_id IS NOT NULL
), least_reached(ad_id, group_id) USING KEY (ad_id) AS (
    SELECT DISTINCT ad_id, ad_id FROM held
    UNION ALL
    SELECT b.ad_id, min(offer.group_id)
    FROM least_reached offer
    JOIN held a ON a.ad_id = offer.ad_id
    JOIN held b ON b.token = a.token
    JOIN recurring.least_reached known ON known.ad_id = b.ad_id AND offer.group_id < known.group_id
    GROUP BY b.ad_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM least_reached
