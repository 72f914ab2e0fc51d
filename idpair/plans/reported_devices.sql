-- Each row of `pairs` with every device reported for either of its ids.
SELECT ${plans/quarter_columns}
FROM (SELECT old_ifa, new_ifa FROM pairs)
LEFT JOIN (SELECT old_ifa, device_old, data_month FROM pairs) USING (old_ifa)
LEFT JOIN (SELECT new_ifa, device_new FROM pairs) USING (new_ifa)
