WITH RECURSIVE held AS (
    SELECT DISTINCT ad_id, contact FROM ad_extractions JOIN mentions USING (line_id)
), least_reached(ad_id, cluster_id) USING KEY (ad_id) AS (
    SELECT DISTINCT ad_id, ad_id FROM held
    UNION ALL
    SELECT b.ad_id, min(offer.cluster_id)
    FROM least_reached offer
    JOIN held a ON a.ad_id = offer.ad_id
    JOIN held b ON b.contact = a.contact
    JOIN recurring.least_reached known
        ON known.ad_id = b.ad_id AND offer.cluster_id < known.cluster_id
    GROUP BY b.ad_id
), totals AS (
    SELECT cluster_id, count(DISTINCT ad_id) AS ad_count, count(DISTINCT contact) AS contact_count
    FROM least_reached JOIN held USING (ad_id) GROUP BY cluster_id
)
SELECT * FROM least_reached JOIN totals USING (cluster_id)
