WITH moves AS (
    SELECT
        market, device_old.device_vendor AS old_vendor, device_new.device_vendor AS new_vendor,
        landed_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start
    FROM device_pairs
    WHERE device_old.device_vendor IS NOT NULL AND device_new.device_vendor IS NOT NULL
)
SELECT
    window_start, market, vendor, count(*) FILTER (old_vendor = new_vendor) AS kept,
    count(*) FILTER (new_vendor <> vendor) AS lost, count(*) FILTER (old_vendor <> vendor) AS gained
FROM (SELECT *, unnest(list_distinct([old_vendor, new_vendor])) AS vendor FROM moves)
GROUP BY ALL
