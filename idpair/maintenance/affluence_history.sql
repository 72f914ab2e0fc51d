WITH monthly AS (
    SELECT
        market, ifa, data_month,
        first(final_affluence ORDER BY landed_at DESC, final_affluence DESC) AS affluence
    FROM affluence_bands WHERE ifa IS NOT NULL AND final_affluence IS NOT NULL GROUP BY ALL
), runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY market, ifa ORDER BY data_month)
        - row_number() OVER (PARTITION BY market, ifa, affluence ORDER BY data_month) AS run
    FROM monthly
)
SELECT
    market, ifa, min(data_month) AS valid_from,
    lead(min(data_month)) OVER (PARTITION BY market, ifa ORDER BY min(data_month)) AS valid_to,
    affluence, count(*) AS months_seen
FROM runs GROUP BY market, ifa, affluence, run
