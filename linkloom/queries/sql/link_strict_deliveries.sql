WITH deliveries AS (
    SELECT feed, delivered_on, count(*) AS line_count, count(reason) AS bad_lines,
        count(reason) = 0 AS accepted
    FROM (
        SELECT kind AS feed, delivered_on, reason FROM checked_lines
        UNION ALL
        SELECT 'crawl', delivered_on, reason FROM checked_crawl WHERE crawl = 1
    ) GROUP BY ALL
), accepted_records AS (
    SELECT source_key, crawl_key, ad_id FROM records
    WHERE delivered_on IN (SELECT delivered_on FROM deliveries WHERE feed = 'crawl' AND accepted)
), lanes AS (
    SELECT kind AS feed, delivered_on, true AS accepted,
        count(ad_id) AS success_rows, count(*) - count(ad_id) AS fail_rows
    FROM extractions LEFT JOIN accepted_records USING (source_key, crawl_key)
    GROUP BY kind, delivered_on
)
SELECT deliveries.*, success_rows, fail_rows
FROM deliveries LEFT JOIN lanes USING (feed, delivered_on, accepted)
