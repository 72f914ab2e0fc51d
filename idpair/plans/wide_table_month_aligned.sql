WITH flat AS (
    SELECT owner,
    ${operators/flat_columns}
    FROM (${operators/switches})
), profiles AS (
    SELECT market, data_month, ifa AS owner, gender, age_cat, connection_type FROM telco_profiles
    QUALIFY row_number() OVER (
        PARTITION BY market, data_month, ifa
        ORDER BY landed_at DESC, gender DESC NULLS LAST, age_cat DESC NULLS LAST,
            connection_type DESC NULLS LAST) = 1
), bands AS (
    SELECT market, data_month, ifa AS owner, final_affluence AS affluence FROM affluence_bands
    QUALIFY row_number() OVER (
        PARTITION BY market, data_month, ifa
        ORDER BY landed_at DESC, final_affluence DESC NULLS LAST) = 1
), lists AS (
    SELECT DISTINCT market, data_month, ifa AS owner, lifestage FROM lifestage_lists
), carriers AS (
    SELECT DISTINCT market, data_month, ifa AS owner, carrier FROM (${sources/carrier_rows})
), homes AS (
    SELECT market, ifa AS owner, left(home_geohash, 6) AS home_geohash6
    FROM (${sources/homes}) WHERE data_month = 202106
    QUALIFY row_number() OVER (
        PARTITION BY market, ifa
        ORDER BY home_total_days DESC NULLS LAST, home_geohash DESC NULLS LAST) = 1
)
SELECT
    flat.* EXCLUDE (owner), gender, age_cat, connection_type, affluence, lifestage, home_geohash6,
    carrier AS cellular_carriers
FROM flat
LEFT JOIN profiles USING (market, data_month, owner)
LEFT JOIN bands USING (market, data_month, owner)
LEFT JOIN lists USING (market, data_month, owner)
LEFT JOIN carriers USING (market, data_month, owner)
LEFT JOIN homes USING (market, owner)
