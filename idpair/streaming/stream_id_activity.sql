WITH numbered AS (
    SELECT *,
        data_month // 100 * 12 + data_month % 100
            - dense_rank() OVER (PARTITION BY market, ifa ORDER BY data_month) AS spell
    FROM telco_profiles WHERE ifa IS NOT NULL
)
SELECT
    market, ifa, min(data_month) AS first_month, max(data_month) AS last_month,
    count(*) AS profile_rows, coalesce(sum(ad_requests), 0)::BIGINT AS ad_requests
FROM numbered GROUP BY market, ifa, spell
