SELECT
    market, ifa,
    first(gender ORDER BY data_month DESC, landed_at DESC, gender DESC)
        FILTER (gender IS NOT NULL) AS gender,
    first(age_cat ORDER BY data_month DESC, landed_at DESC, age_cat DESC)
        FILTER (age_cat IS NOT NULL) AS age_cat,
    first(connection_type ORDER BY data_month DESC, landed_at DESC, connection_type DESC)
        FILTER (connection_type IS NOT NULL) AS connection_type,
    min(data_month) AS first_month, max(data_month) AS last_month
FROM telco_profiles WHERE ifa IS NOT NULL GROUP BY market, ifa
