-- The geohash is found by halving the longitude and the latitude range in turn.
WITH RECURSIVE homes AS (${sources/homes}
), halving(lat, lon, step, bits, south, west) AS (
    SELECT DISTINCT home_latitude, home_longitude, 0, 0::BIGINT, -90::DOUBLE, -180::DOUBLE
    FROM homes
    WHERE home_latitude >= -90 AND home_latitude < 90
        AND home_longitude >= -180 AND home_longitude < 180
        AND isfinite(home_latitude + home_longitude)
        AND NOT (home_latitude = 0 AND home_longitude = 0)
    UNION ALL
    SELECT
        lat, lon, step + 1, bits * 4 + 2 * (lon >= mid_lon)::INT + (lat >= mid_lat)::INT,
        if(lat >= mid_lat, mid_lat, south), if(lon >= mid_lon, mid_lon, west)
    FROM (
        SELECT *, south + 90 / (1 << step) AS mid_lat, west + 180 / (1 << step) AS mid_lon
        FROM halving WHERE step < 15)
), cells AS (
    SELECT lat, lon, array_to_string([
        '0123456789bcdefghjkmnpqrstuvwxyz'[((bits >> shift) & 31) + 1]
        FOR shift IN [25, 20, 15, 10, 5, 0]], '') AS computed6
    FROM halving WHERE step = 15
)
SELECT
    market, data_month, ifa,
    if(length(home_geohash) >= 6, lower(left(home_geohash, 6)), NULL) AS stored6, computed6,
    CASE
        WHEN computed6 IS NULL THEN 'no_point' WHEN stored6 IS NULL THEN 'no_geohash'
        WHEN stored6 = computed6 THEN 'agree' ELSE 'differ'
    END AS status
FROM homes LEFT JOIN cells ON lat = home_latitude AND lon = home_longitude
