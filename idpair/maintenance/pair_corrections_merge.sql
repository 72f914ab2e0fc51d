SELECT
    market, data_month, old_ifa, new_ifa,
    device_old.device_name AS old_device_name, device_new.device_name AS new_device_name,
    count(DISTINCT landed_at) OVER pair AS versions, landed_at::DATE AS last_landed
FROM device_pairs
WHERE old_ifa IS NOT NULL AND new_ifa IS NOT NULL
WINDOW pair AS (PARTITION BY market, data_month, old_ifa, new_ifa)
QUALIFY row_number() OVER (
    pair ORDER BY landed_at DESC, device_old.device_name DESC NULLS LAST,
        device_new.device_name DESC NULLS LAST) = 1
