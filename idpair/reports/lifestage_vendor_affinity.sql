WITH moves AS MATERIALIZED (
    SELECT *,
        count(*) OVER (PARTITION BY market, new_vendor) / count(*) OVER (PARTITION BY market)
            AS market_share
    FROM (${operators/switches}) WHERE new_vendor IS NOT NULL
), counted AS (
    SELECT s.market, lifestage, new_vendor, market_share, count(DISTINCT switch_id) AS switches
    FROM moves s JOIN lifestage_lists l ON l.market = s.market AND l.ifa = s.owner
    WHERE (s.data_month // 100 - l.data_month // 100) * 12
        + s.data_month % 100 - l.data_month % 100 BETWEEN 0 AND 2
    GROUP BY ALL
)
SELECT
    market, lifestage, new_vendor, switches,
    switches / sum(switches) OVER (PARTITION BY market, lifestage) AS share,
    share / market_share AS affinity
FROM counted
