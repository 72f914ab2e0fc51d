WITH monthly AS (
    SELECT market, ifa, data_month, list(DISTINCT carrier) AS carriers
    FROM (${sources/carrier_rows})
    WHERE ifa <> '00000000-0000-0000-0000-000000000000' GROUP BY ALL
), compared AS (
    SELECT
        s.market, b.carriers AS had, a.carriers AS has,
        unnest(list_distinct(b.carriers || a.carriers)) AS carrier
    FROM (${operators/switches}) s
    ASOF JOIN monthly b ON b.market = s.market AND b.ifa = s.old_ifa
        AND s.data_month >= b.data_month
    ASOF JOIN monthly a ON a.market = s.market AND a.ifa = s.new_ifa
        AND s.data_month <= a.data_month
)
SELECT
    market, carrier,
    count(*) FILTER (list_contains(had, carrier) AND list_contains(has, carrier)) AS kept,
    count(*) FILTER (NOT list_contains(has, carrier)) AS lost,
    count(*) FILTER (NOT list_contains(had, carrier)) AS gained,
    lost / nullif(kept + lost, 0) AS churn_rate
FROM compared GROUP BY market, carrier
