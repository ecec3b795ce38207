SELECT DISTINCT ON (kind, line, extracted_at) kind, source_name, crawl_id, payload, extracted_at
FROM extractions
