-- The inputs of an MY wide table, for the `months` named before.
pairs AS (
    SELECT * FROM device_pairs SEMI JOIN months USING (data_month) WHERE market = 'MY'
), telco AS (
    SELECT ifa AS old_ifa, gender, age_cat, connection_type, cellular_carriers AS carrier_list
    FROM telco_profiles SEMI JOIN months USING (data_month) WHERE market = 'MY'
), bands AS (
    SELECT ifa AS old_ifa, final_affluence AS affluence
    FROM affluence_bands SEMI JOIN months USING (data_month) WHERE market = 'MY'
), lists AS (
    SELECT ifa AS old_ifa, lifestage
    FROM lifestage_lists SEMI JOIN months USING (data_month) WHERE market = 'MY'
), homes AS (
    SELECT
        ifa AS old_ifa, left(home_geohash, 6) AS home_geohash6,
        home_state, home_district, home_parlimen
    FROM home_locations_my WHERE data_month = 202106
)
