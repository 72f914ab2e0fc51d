SELECT market, data_month, lifestage, ifa
FROM lifestage_lists
WHERE (market = 'MY' AND data_month BETWEEN 202101 AND 202103)
    OR (market = 'TH' AND data_month BETWEEN 202011 AND 202101)
