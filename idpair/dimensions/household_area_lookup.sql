SELECT
    m.market, household_id, household_size, ifa, left(home_geohash, 6) AS home_geohash6,
    geohash6 IS NOT NULL AS in_lookup, cell_region, cell_district, area_type
FROM (${dimensions/household_member_rows}) m
LEFT JOIN geohash_cells c ON c.market = m.market AND c.geohash6 = left(m.home_geohash, 6)
