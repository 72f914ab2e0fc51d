-- The id of every row of every source.
SELECT 'old' AS source, market, data_month, old_ifa AS ifa FROM device_pairs
UNION ALL SELECT 'new', market, data_month, new_ifa FROM device_pairs
UNION ALL SELECT 'telco', market, data_month, ifa FROM telco_profiles
UNION ALL SELECT 'affluence', market, data_month, ifa FROM affluence_bands
UNION ALL SELECT 'lifestage', market, data_month, ifa FROM lifestage_lists
UNION ALL SELECT 'home', market, data_month, ifa FROM (${sources/homes})
