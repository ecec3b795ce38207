WITH waits AS (
    SELECT line_id, kind, greatest(min(r.delivered_on - e.delivered_on), 0)::INT AS wait_days
    FROM extractions e JOIN all_records r USING (source_key, crawl_key)
    WHERE ad_id IS NOT NULL GROUP BY ALL
), totals AS (
    SELECT kind, count(*) AS total FROM extractions GROUP BY ALL
)
SELECT kind, wait_days, count(*) AS extractions,
    sum(count(*)) OVER (PARTITION BY kind ORDER BY wait_days) / total AS share_linked
FROM waits JOIN totals USING (kind) GROUP BY kind, wait_days, total
