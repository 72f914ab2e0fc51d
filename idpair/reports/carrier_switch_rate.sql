WITH ids AS (
    SELECT DISTINCT market, data_month, ifa, switched
    FROM telco_profiles
    SEMI JOIN device_pairs USING (market, data_month)
    LEFT JOIN (SELECT DISTINCT market, data_month, old_ifa AS ifa, 1 AS switched FROM device_pairs)
        USING (market, data_month, ifa)
    WHERE ifa IS NOT NULL
), markets AS (
    SELECT market, data_month, count(switched) / count(*) AS market_rate FROM ids GROUP BY ALL
)
SELECT
    market, data_month, carrier, count(*) AS base_ids, count(switched) AS switched_ids,
    count(switched) / count(*) AS switch_rate, market_rate
FROM ids
JOIN (SELECT DISTINCT market, data_month, ifa, carrier FROM (${sources/carrier_rows}))
    USING (market, data_month, ifa)
JOIN markets USING (market, data_month)
GROUP BY ALL
