SELECT kind, hour_start, count(*) AS line_count, count(reason) AS bad_lines,
    count(*) FILTER (is_linked) AS linked,
    linked / nullif(line_count - bad_lines, 0) AS link_yield
FROM (SELECT *, time_bucket(INTERVAL 1 HOUR, extracted_at) AS hour_start FROM checked_lines)
LEFT JOIN (SELECT line_id, is_linked FROM judged_extractions) USING (line_id)
WHERE extracted_at IS NOT NULL GROUP BY kind, hour_start
