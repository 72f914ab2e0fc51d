WITH links AS (
    SELECT DISTINCT market, old_ifa, new_ifa FROM device_pairs
    WHERE '00000000-0000-0000-0000-000000000000' NOT IN (old_ifa, new_ifa)
), points AS (
    SELECT market, ifa, radians(home_latitude) AS lat, radians(home_longitude) AS lon
    FROM (${sources/homes})
    WHERE data_month = 202106 AND abs(home_latitude) <= 90 AND abs(home_longitude) <= 180
        AND isfinite(home_latitude + home_longitude)
        AND NOT (home_latitude = 0 AND home_longitude = 0)
), compared AS (
    SELECT l.*,
        sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2 AS h
    FROM links l
    LEFT JOIN points a ON a.market = l.market AND a.ifa = l.old_ifa
    LEFT JOIN points b ON b.market = l.market AND b.ifa = l.new_ifa
)
SELECT market, old_ifa, new_ifa, min(2 * 6371 * asin(sqrt(if(h > 1, 1, h)))) AS distance_km
FROM compared GROUP BY ALL
