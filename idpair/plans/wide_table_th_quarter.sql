WITH pairs AS (
    SELECT * FROM device_pairs WHERE market = 'TH' AND data_month BETWEEN 202101 AND 202103
), telco AS (
    SELECT ifa AS old_ifa, gender, age_cat, connection_type, cellular_carriers AS carrier_list
    FROM telco_profiles WHERE market = 'TH' AND data_month BETWEEN 202101 AND 202103
), lists AS (
    SELECT ifa AS old_ifa
    FROM lifestage_lists WHERE market = 'TH' AND data_month BETWEEN 202011 AND 202101
), homes AS (
    SELECT
        ifa AS old_ifa, left(home_geohash, 6) AS home_geohash6,
        home_province, home_district, home_sub_district
    FROM home_locations_th WHERE data_month = 202106
), combined AS (
    SELECT * FROM (${plans/reported_devices})
    LEFT JOIN telco USING (old_ifa) LEFT JOIN lists USING (old_ifa) LEFT JOIN homes USING (old_ifa)
)
${plans/pooled_carriers}
