SELECT
    p.market, p.data_month, p.old_ifa, p.new_ifa, t.data_month AS telco_month, t.connection_type,
    (t.landed_at::DATE - p.landed_at::DATE)::INTEGER AS wait_days
FROM device_pairs p
LEFT JOIN telco_profiles t ON t.market = p.market
    AND t.ifa = nullif(p.new_ifa, '00000000-0000-0000-0000-000000000000')
    AND t.landed_at BETWEEN p.landed_at - INTERVAL 7 DAY AND p.landed_at + INTERVAL 45 DAY
