-- The homes of both markets in one schema.
SELECT
    'MY' AS market, data_month, ifa, home_geohash, home_latitude, home_longitude, home_total_days,
    home_state AS region, home_district AS district, home_parlimen AS area
FROM home_locations_my
UNION ALL
SELECT
    'TH', data_month, ifa, home_geohash, home_latitude, home_longitude, home_total_days,
    home_province, home_district, home_sub_district
FROM home_locations_th
