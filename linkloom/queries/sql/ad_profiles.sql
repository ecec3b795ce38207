WITH counts AS (
    SELECT ad_id, count(*) AS extractions, min(hourly) AS min_hourly, max(hourly) AS max_hourly,
        count(*) FILTER (kind = 'flag' AND payload = '1') AS ones,
        count(*) FILTER (kind = 'flag' AND payload = '0') AS zeros
    FROM ad_extractions LEFT JOIN (SELECT line_id, hourly FROM prices) USING (line_id)
    GROUP BY ad_id
), items AS (
    SELECT line_id, contact AS item FROM mentions
    UNION ALL
    SELECT line_id, unnest(payload_values) FROM extractions WHERE kind = 'service'
), lists AS (
    SELECT ad_id,
        list(DISTINCT item ORDER BY item) FILTER (kind = 'phone') AS phones,
        list(DISTINCT item ORDER BY item) FILTER (kind = 'email') AS emails,
        list(DISTINCT item ORDER BY item) FILTER (kind = 'service') AS services
    FROM ad_extractions JOIN items USING (line_id) WHERE item != '' GROUP BY ad_id
)
SELECT ad_id, extractions, coalesce(phones, []) AS phones, coalesce(emails, []) AS emails,
    coalesce(services, []) AS services, min_hourly, max_hourly,
    if(ones = zeros, NULL, ones > zeros) AS business
FROM counts LEFT JOIN lists USING (ad_id)
