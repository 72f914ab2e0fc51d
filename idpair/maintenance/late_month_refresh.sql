WITH switches AS (
    SELECT market, data_month, min(landed_at) AS first_landed, max(landed_at) AS last_landed
    FROM device_pairs GROUP BY market, data_month, old_ifa, new_ifa, device_old, device_new
)
SELECT
    market, data_month,
    count(*) FILTER (first_landed < TIMESTAMP '2021-07-01') AS rows_before,
    count(*) AS rows_after,
    max(last_landed) >= TIMESTAMP '2021-07-01' AS rewritten
FROM switches GROUP BY ALL
