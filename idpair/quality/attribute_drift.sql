WITH seen AS (
    SELECT market, data_month, 'gender' AS attribute, gender AS value FROM telco_profiles
    UNION ALL SELECT market, data_month, 'age_cat', age_cat FROM telco_profiles
    UNION ALL SELECT market, data_month, 'connection_type', connection_type FROM telco_profiles
    UNION ALL SELECT market, data_month, 'carrier', unnest(cellular_carriers) FROM telco_profiles
), shares AS (
    SELECT
        market, attribute, data_month, value,
        count(*) / sum(count(*)) OVER (PARTITION BY market, attribute, data_month) AS share
    FROM seen GROUP BY market, attribute, data_month, value
), months AS (
    SELECT *,
        lag(data_month) OVER (PARTITION BY market, attribute ORDER BY data_month) AS previous_month
    FROM (SELECT DISTINCT market, attribute, data_month FROM seen)
), compared AS (
    SELECT
        m.market, m.attribute, m.data_month, m.previous_month, s.value,
        max(share) FILTER (s.data_month = m.data_month) AS later,
        max(share) FILTER (s.data_month = m.previous_month) AS earlier
    FROM months m JOIN shares s USING (market, attribute)
    WHERE m.previous_month IS NOT NULL AND s.data_month IN (m.data_month, m.previous_month)
    GROUP BY ALL
)
SELECT
    market, attribute, data_month, previous_month,
    sum(abs(coalesce(later, 0) - coalesce(earlier, 0))) / 2 AS distance,
    count(*) FILTER (earlier IS NULL) AS new_values, count(*) FILTER (later IS NULL) AS lost_values
FROM compared GROUP BY ALL
