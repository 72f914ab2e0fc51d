WITH released AS (
    SELECT *, regexp_replace(device_old.device_year_of_release, '[a-z_]', '', 'g') AS digits
    FROM (${operators/switches})
), aged AS (
    SELECT *,
        CASE WHEN regexp_full_match(digits, '[0-9]{4}')
            THEN data_month // 100 - digits::INTEGER END AS difference
    FROM released
), counted AS (
    SELECT market, old_vendor, if(difference >= 0, difference, NULL) AS age_years, count(*) AS switches
    FROM aged GROUP BY ALL
)
SELECT *,
    CASE WHEN age_years IS NOT NULL
        THEN sum(switches) OVER (dated ORDER BY age_years) / sum(switches) OVER dated
    END AS cumulative_share
FROM counted
WINDOW dated AS (PARTITION BY market, old_vendor, age_years IS NULL)
