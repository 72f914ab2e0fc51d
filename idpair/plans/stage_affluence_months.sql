SELECT data_month, ifa, final_affluence
FROM affluence_bands WHERE market = 'MY' AND data_month BETWEEN 202101 AND 202103
