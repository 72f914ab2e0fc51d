WITH shared AS (
    SELECT market, carrier, new_vendor, 1 / count(*) OVER (PARTITION BY switch_id) AS weight
    FROM (${operators/switches})
    LEFT JOIN (
        SELECT DISTINCT market, data_month, ifa AS owner, carrier FROM (${sources/carrier_rows})
    ) USING (market, data_month, owner)
)
SELECT
    market, carrier, new_vendor, count(*) AS switches, sum(weight) AS weighted_switches,
    sum(weight) / sum(sum(weight)) OVER (PARTITION BY market, carrier) AS share_of_carrier
FROM shared GROUP BY market, carrier, new_vendor
