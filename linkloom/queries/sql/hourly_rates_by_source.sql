SELECT source_name, minutes, count(*) AS offers, min(hourly) AS min_hourly,
    median(hourly) AS median_hourly, avg(hourly) AS mean_hourly, max(hourly) AS max_hourly
FROM (SELECT DISTINCT source_name, crawl_id, amount, minutes, hourly FROM prices WHERE is_linked)
GROUP BY ALL
