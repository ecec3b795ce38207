SELECT * FROM (
    SELECT kind, ad_id, url, generate_subscripts(payload_values, 1)::INT AS pos,
        unnest(payload_values) AS value
    FROM joined WHERE lane = 'success'
) WHERE value != ''
