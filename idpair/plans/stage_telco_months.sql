SELECT market, data_month, ifa, gender, age_cat, cellular_carriers, connection_type
FROM telco_profiles WHERE data_month BETWEEN 202101 AND 202103
