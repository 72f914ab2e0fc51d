WITH moves AS (
    SELECT * FROM (${operators/switches}) WHERE old_vendor IS NOT NULL AND new_vendor IS NOT NULL
), vendors AS (
    SELECT DISTINCT market, unnest([old_vendor, new_vendor]) AS vendor FROM moves
), balances AS (
    SELECT
        market, vendor, data_month,
        count(*) FILTER (old_vendor = vendor AND new_vendor = vendor) AS kept,
        count(*) FILTER (old_vendor = vendor AND new_vendor <> vendor) AS lost,
        count(*) FILTER (old_vendor <> vendor AND new_vendor = vendor) AS gained
    FROM vendors JOIN moves USING (market) GROUP BY ALL
)
SELECT *,
    kept / nullif(kept + lost, 0) AS loyalty,
    (sum(gained - lost) OVER (PARTITION BY market, vendor ORDER BY data_month))::BIGINT
        AS running_net
FROM balances
