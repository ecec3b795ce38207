WITH lines AS (
    SELECT kind, count(*) AS line_count, count(reason) AS bad_lines FROM checked_lines GROUP BY ALL
)
SELECT kind, line_count, bad_lines, line_count - bad_lines AS extractions,
    count(DISTINCT line_id) FILTER (lane = 'success') AS linked,
    count(*) FILTER (lane = 'success') AS success_rows,
    count(*) FILTER (lane = 'fail') AS fail_rows,
    linked / nullif(line_count - bad_lines, 0) AS link_yield
FROM lines LEFT JOIN joined USING (kind)
GROUP BY kind, line_count, bad_lines
