SELECT p.market, p.data_month, p.old_ifa, p.new_ifa, profile.*, band.*
FROM device_pairs p
LEFT JOIN LATERAL (
    SELECT t.data_month AS telco_month, gender, age_cat, connection_type FROM telco_profiles t
    WHERE t.market = p.market AND t.ifa = p.old_ifa AND t.data_month <= p.data_month
    ORDER BY t.data_month DESC, t.landed_at DESC, gender DESC NULLS LAST, age_cat DESC NULLS LAST,
        connection_type DESC NULLS LAST
    LIMIT 1
) profile ON true
LEFT JOIN LATERAL (
    SELECT a.data_month AS affluence_month, final_affluence AS affluence FROM affluence_bands a
    WHERE a.market = p.market AND a.ifa = p.old_ifa AND a.data_month <= p.data_month
    ORDER BY a.data_month DESC, a.landed_at DESC, final_affluence DESC NULLS LAST
    LIMIT 1
) band ON true
