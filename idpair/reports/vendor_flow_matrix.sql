SELECT
    market, data_month, old_vendor, new_vendor, count(*) AS switches,
    count(*) / sum(count(*)) OVER (PARTITION BY market, data_month, old_vendor) AS share_of_old,
    count(*) / sum(count(*)) OVER (PARTITION BY market, data_month, new_vendor) AS share_of_new
FROM (${operators/switches})
GROUP BY market, data_month, old_vendor, new_vendor
