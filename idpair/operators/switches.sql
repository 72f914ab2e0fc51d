-- Pair rows that are equal apart from their landing time, counted once and numbered.
SELECT
    *,
    row_number() OVER () AS switch_id,
    nullif(old_ifa, '00000000-0000-0000-0000-000000000000') AS owner,
    device_old.device_vendor AS old_vendor,
    device_new.device_vendor AS new_vendor,
    device_old.device_name AS old_name,
    device_new.device_name AS new_name
FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM device_pairs)
