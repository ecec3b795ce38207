WITH recovered AS (
    SELECT * FROM keyed_lines
    WHERE reading = 'other' AND reason IS NULL
        AND line_id IN (SELECT line_id FROM checked_lines WHERE reason IS NOT NULL)
)
SELECT kind, shift AS shift_used, source_name, crawl_id, payload, ad_id, url,
    if(ad_id IS NULL, 'fail', 'success') AS lane
FROM recovered LEFT JOIN records USING (source_key, crawl_key)
