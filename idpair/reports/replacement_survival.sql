WITH dated AS (
    SELECT *, data_month // 100 * 12 + data_month % 100 AS m FROM device_pairs
), changes AS (
    SELECT * FROM dated WHERE old_ifa IS DISTINCT FROM new_ifa
), starts AS (
    SELECT market, new_ifa AS ifa, m AS began, device_new.device_vendor AS vendor FROM changes
    WHERE new_ifa <> '00000000-0000-0000-0000-000000000000'
    QUALIFY row_number() OVER (
        PARTITION BY market, new_ifa ORDER BY m, device_new.device_vendor NULLS LAST) = 1
), holdings AS (
    SELECT s.*, (
        SELECT min(m) FROM changes c
        WHERE c.market = s.market AND c.old_ifa = s.ifa AND c.m >= s.began) AS ended
    FROM starts s
), counted AS (
    SELECT
        market, vendor, coalesce(ended, (SELECT max(m) FROM dated)) - began AS months_held,
        count(ended) AS replaced, count(*) - count(ended) AS censored
    FROM holdings GROUP BY 1, 2, 3
), risks AS (
    SELECT
        market, vendor, months_held,
        (sum(replaced + censored) OVER (PARTITION BY market, vendor ORDER BY months_held DESC))
            ::BIGINT AS at_risk,
        replaced, censored
    FROM counted
)
SELECT *,
    product(1 - replaced / at_risk) OVER (PARTITION BY market, vendor ORDER BY months_held)
        AS survival
FROM risks
