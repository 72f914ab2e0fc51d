WITH residents AS (
    SELECT market, ifa, switched, radians(home_latitude) AS lat, radians(home_longitude) AS lon
    FROM (${sources/homes})
    LEFT JOIN (SELECT DISTINCT market, old_ifa AS ifa, true AS switched FROM device_pairs)
        USING (market, ifa)
    WHERE data_month = 202106 AND ifa <> '00000000-0000-0000-0000-000000000000'
        AND abs(home_latitude) <= 90 AND abs(home_longitude) <= 180
        AND isfinite(home_latitude + home_longitude)
), centres AS (
    SELECT market, geohash6, radians(cell_latitude) AS lat, radians(cell_longitude) AS lon
    FROM geohash_cells WHERE abs(cell_latitude) <= 90 AND abs(cell_longitude) <= 180
        AND isfinite(cell_latitude + cell_longitude)
), near AS (
    SELECT geohash6, ifa, switched FROM centres a JOIN residents b USING (market)
    WHERE 2 * 6371 * asin(sqrt(least(1,
        sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2
    ))) <= 2
)
SELECT
    geohash6, market, count(DISTINCT ifa) AS resident_ids,
    count(DISTINCT ifa) FILTER (switched) AS switched_ids,
    switched_ids / nullif(resident_ids, 0) AS switch_rate
FROM geohash_cells LEFT JOIN near USING (geohash6)
GROUP BY geohash6, market
