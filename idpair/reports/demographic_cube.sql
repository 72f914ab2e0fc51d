SELECT
    market, grouping(gender, age_cat, affluence, new_vendor)::INTEGER AS rolled_up,
    gender, age_cat, affluence, new_vendor,
    count(DISTINCT switch_id) AS switches, count(DISTINCT old_ifa) AS old_ids
FROM (${operators/switches})
LEFT JOIN (SELECT market, data_month, ifa AS owner, gender, age_cat FROM telco_profiles)
    USING (market, data_month, owner)
LEFT JOIN (
    SELECT market, data_month, ifa AS owner, final_affluence AS affluence FROM affluence_bands
) USING (market, data_month, owner)
GROUP BY market, CUBE (gender, age_cat, affluence, new_vendor)
