SELECT
    market, data_month, old_ifa, new_ifa,
    CASE
        WHEN old_ifa IS NULL OR new_ifa IS NULL THEN 'missing_id'
        WHEN NOT regexp_full_match(old_ifa, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
            OR NOT regexp_full_match(new_ifa, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
            THEN 'malformed_id'
        WHEN '00000000-0000-0000-0000-000000000000' IN (old_ifa, new_ifa) THEN 'zero_id'
        WHEN lower(old_ifa) = lower(new_ifa) THEN 'same_id'
        WHEN device_old IS NULL OR device_new IS NULL THEN 'missing_device'
        WHEN row_number() OVER (
            PARTITION BY market, data_month, old_ifa, new_ifa, device_old, device_new
            ORDER BY landed_at) = 1 THEN 'ok'
        ELSE 'repeat'
    END AS verdict
FROM device_pairs
