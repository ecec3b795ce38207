SELECT row_number() OVER (ORDER BY count(*) DESC, source_name, crawl_id)::INT AS place,
    source_name, crawl_id, count(DISTINCT line_id) AS extractions,
    count(*) FILTER (matched) // count(DISTINCT line_id) AS record_count,
    count(*) AS joined_rows, count(*) / sum(count(*)) OVER () AS share
FROM joined GROUP BY source_name, crawl_id QUALIFY place <= 100
