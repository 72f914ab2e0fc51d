WITH bands AS (
    SELECT DISTINCT market, data_month, ifa AS owner, final_affluence AS affluence
    FROM affluence_bands WHERE final_affluence IS NOT NULL
), moves AS (
    SELECT
        market, affluence, device_old.pricegrade AS old_pricegrade,
        device_new.pricegrade AS new_pricegrade,
        regexp_full_match(device_old.pricegrade, '[0-9]')
            AND regexp_full_match(device_new.pricegrade, '[0-9]') AS graded,
        CASE WHEN isfinite(device_old.price) AND device_old.price > 0
            AND isfinite(device_new.price) AND device_new.price > 0
            THEN device_new.price::DOUBLE - device_old.price::DOUBLE END AS step
    FROM (${operators/switches}) LEFT JOIN bands USING (market, data_month, owner)
)
SELECT
    market, affluence, old_pricegrade, count(*) AS switches,
    count(*) FILTER (graded AND new_pricegrade < old_pricegrade) AS upgrades,
    count(*) FILTER (graded AND new_pricegrade > old_pricegrade) AS downgrades,
    count(step) AS priced, avg(step) AS mean_step, median(step) AS median_step
FROM moves GROUP BY ALL
