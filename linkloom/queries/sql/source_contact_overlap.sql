WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY source_name) AS set_size
    FROM (SELECT DISTINCT source_name, contact FROM mentions WHERE source_id IS NOT NULL)
)
SELECT a.source_name AS source_a, b.source_name AS source_b, count(*) AS shared_contacts,
    count(*) / (a.set_size + b.set_size - count(*)) AS jaccard
FROM held a JOIN held b ON a.contact = b.contact AND a.source_name < b.source_name
GROUP BY a.source_name, b.source_name, a.set_size, b.set_size
