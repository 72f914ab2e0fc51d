WITH pairs AS (
    SELECT *, nullif(old_ifa, '00000000-0000-0000-0000-000000000000') AS ifa FROM device_pairs
), lists AS (
    SELECT
        market, data_month, ifa, string_agg(DISTINCT lifestage, ',' ORDER BY lifestage) AS lifestages
    FROM lifestage_lists GROUP BY ALL
), homes AS (
    SELECT market, ifa, left(home_geohash, 6) AS home_geohash6
    FROM (${sources/homes}) WHERE data_month = 202106
    QUALIFY row_number() OVER (
        PARTITION BY market, ifa
        ORDER BY home_total_days DESC NULLS LAST, home_geohash DESC NULLS LAST) = 1
)
SELECT
    market, data_month, old_ifa, new_ifa, device_old.device_vendor AS old_vendor,
    device_new.device_vendor AS new_vendor, carrier, lifestages, home_geohash6
FROM pairs
LEFT JOIN (SELECT DISTINCT market, data_month, ifa, carrier FROM (${sources/carrier_rows}))
    USING (market, data_month, ifa)
LEFT JOIN lists USING (market, data_month, ifa)
LEFT JOIN homes USING (market, ifa)
