SELECT
    market, (3 - grouping(region) - grouping(district) - grouping(area))::INTEGER AS depth,
    region, district, area, count(DISTINCT ifa) AS resident_ids,
    count(DISTINCT ifa) FILTER (switched) AS switched_ids,
    switched_ids / resident_ids AS switch_rate
FROM (${sources/homes})
LEFT JOIN (SELECT DISTINCT market, old_ifa AS ifa, true AS switched FROM device_pairs)
    USING (market, ifa)
WHERE data_month = 202106 AND ifa <> '00000000-0000-0000-0000-000000000000'
GROUP BY market, ROLLUP (region, district, area)
