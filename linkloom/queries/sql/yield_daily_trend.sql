WITH days AS (
    SELECT source_name, delivered_on, count(*) AS extractions, count(*) FILTER (is_linked) AS linked
    FROM judged_extractions WHERE source_id IS NOT NULL GROUP BY ALL
)
SELECT d.*, d.linked / d.extractions AS link_yield,
    sum(p.linked) / sum(p.extractions) AS prior_yield,
    coalesce(2 * d.linked * sum(p.extractions) < sum(p.linked) * d.extractions, false) AS dropped
FROM days d
LEFT JOIN days p ON p.source_name = d.source_name
    AND d.delivered_on - p.delivered_on BETWEEN 1 AND 7
GROUP BY d.source_name, d.delivered_on, d.extractions, d.linked
