SELECT kind, source_name, source_id, crawl_id, id_is_integer, payload_values, extracted_at,
    delivered_on
FROM extractions
