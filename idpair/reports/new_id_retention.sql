WITH cohorts AS (
    SELECT market, new_ifa AS ifa, min(data_month) AS cohort_month
    FROM device_pairs WHERE new_ifa IS NOT NULL GROUP BY ALL
)
SELECT
    market, cohort_month, data_month, count(*) AS cohort_ids, count(active) AS active_ids,
    count(active) / count(*) AS active_share
FROM cohorts
JOIN (SELECT DISTINCT market, data_month FROM telco_profiles) USING (market)
LEFT JOIN (SELECT DISTINCT market, data_month, ifa, true AS active FROM telco_profiles)
    USING (market, data_month, ifa)
WHERE data_month >= cohort_month
GROUP BY ALL
