WITH RECURSIVE held AS (
    SELECT DISTINCT page, contact FROM mentions
), least_reached(kind, page, group_id) USING KEY (kind, page) AS (
    SELECT DISTINCT kind, page, page FROM markers
    UNION ALL
    SELECT known.kind, known.page, min(offer.group_id)
    FROM least_reached offer
    JOIN held a ON a.page = offer.page
    JOIN held b ON b.contact = a.contact
    JOIN recurring.least_reached known
        ON known.kind = offer.kind AND known.page = b.page AND offer.group_id < known.group_id
    GROUP BY known.kind, known.page
)
SELECT kind, split_part(page, ':', 1) AS source_name, split_part(page, ':', 2) AS crawl_id,
    group_id, count(*) OVER (PARTITION BY kind, group_id) AS group_size
FROM least_reached
