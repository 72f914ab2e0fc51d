WITH named AS (
    SELECT DISTINCT market, ifa, carrier FROM (${sources/carrier_rows})
)
SELECT
    market, ifa, carrier, count(*) AS profile_rows,
    min(data_month) AS first_month, max(data_month) AS last_month
FROM telco_profiles LEFT JOIN named USING (market, ifa)
WHERE ifa IS NOT NULL AND (carrier IS NULL OR list_contains(cellular_carriers, carrier))
GROUP BY ALL
