SELECT DISTINCT market, device_old.device_vendor AS lost_vendor, data_month, new_ifa AS ifa
FROM device_pairs
WHERE device_old.device_vendor <> device_new.device_vendor
    AND device_old.device_vendor <> '' AND device_new.device_vendor <> ''
    AND new_ifa <> '00000000-0000-0000-0000-000000000000'
