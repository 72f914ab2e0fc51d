-- Each row of `combined` once per carrier in all rows of its old id.
SELECT * FROM (SELECT * EXCLUDE (carrier_list) FROM combined)
LEFT JOIN (SELECT old_ifa, unnest(carrier_list) AS cellular_carriers FROM combined) USING (old_ifa)
