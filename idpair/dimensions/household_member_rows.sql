SELECT market, household_id, home_geohash, household_size, unnest(household_members) AS ifa
FROM households
