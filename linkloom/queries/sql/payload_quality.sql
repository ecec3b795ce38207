SELECT kind, len(payload_values)::INT AS value_count, count(*) AS extractions,
    count(DISTINCT (page, payload)) AS distinct_facts,
    sum(len([v FOR v IN payload_values IF v = '']))::BIGINT AS empty_values,
    sum(len([v FOR v IN payload_values IF v LIKE ' %' OR v LIKE '% ']))::BIGINT AS padded_values,
    max(length(payload))::INT AS longest_payload
FROM extractions GROUP BY ALL
