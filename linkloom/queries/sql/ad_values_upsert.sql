SELECT ad_id, kind, payload, count(*) AS sightings,
    min(extracted_at) AS first_seen, max(extracted_at) AS last_seen
FROM ad_extractions GROUP BY ALL
