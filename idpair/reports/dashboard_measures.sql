WITH wide AS MATERIALIZED (
    SELECT *, count(*)::DOUBLE AS copies FROM (
        SELECT 'wide_table_my_month' AS job, home_state AS region, *
        FROM (${plans/wide_table_my_month})
        UNION ALL BY NAME
        SELECT 'wide_table_my_quarter' AS job, home_state AS region, *
        FROM (${plans/wide_table_my_quarter})
        UNION ALL BY NAME
        SELECT 'wide_table_th_quarter' AS job, home_province AS region, *
        FROM (${plans/wide_table_th_quarter}))
    GROUP BY ALL
), owners AS (
    SELECT DISTINCT
        job, old_ifa, cellular_carriers, region, gender, age_cat, connection_type, affluence
    FROM wide
), reported AS (
    SELECT *, data_month - 202100 AS month
    FROM (SELECT ${operators/flat_columns} FROM device_pairs) pairs
    JOIN (VALUES ('wide_table_my_month', 'MY', 202101), ('wide_table_my_quarter', 'MY', 202103),
                 ('wide_table_th_quarter', 'TH', 202103)) jobs(job, code, last_month)
        ON market = code AND data_month BETWEEN 202101 AND last_month
), unfolded AS (
    SELECT
        job, old_ifa, new_ifa, old_device_vendor, new_device_vendor, old_platform, new_platform,
        old_price, new_price, old_pricegrade, new_pricegrade, copies,
        unnest([
            'total', 'old_vendor', 'new_vendor', 'carrier', 'region', 'month',
            'gender', 'age_cat', 'connection_type', 'affluence']) AS dimension,
        unnest([
            'all', old_device_vendor, new_device_vendor, cellular_carriers, region, month::VARCHAR,
            gender, age_cat, connection_type, affluence]) AS value
    FROM (FROM wide UNION ALL BY NAME FROM reported LEFT JOIN owners USING (job, old_ifa))
), outcomes AS (
    SELECT
        job, dimension, value, copies, copies IS NULL AS is_move,
        (old_device_vendor = new_device_vendor)::INTEGER AS same_vendor,
        (old_platform = new_platform)::INTEGER AS same_platform,
        regexp_full_match(old_pricegrade, '[0-9]') AND regexp_full_match(new_pricegrade, '[0-9]')
            AS graded,
        if(graded, new_pricegrade < old_pricegrade, NULL)::INTEGER AS up,
        if(graded, new_pricegrade > old_pricegrade, NULL)::INTEGER AS down,
        if(isfinite(old_price) AND old_price > 0 AND isfinite(new_price) AND new_price > 0,
           new_price::DOUBLE - old_price::DOUBLE, NULL) AS step
    FROM (FROM unfolded WHERE copies > 0
          UNION ALL SELECT DISTINCT * FROM unfolded WHERE copies IS NULL)
    WHERE NOT (job = 'wide_table_my_month' AND dimension = 'month')
        AND NOT (job = 'wide_table_th_quarter' AND dimension = 'affluence')
)
SELECT
    job, dimension, value, count(*) FILTER (is_move) AS moves,
    avg(same_vendor) FILTER (is_move) AS vendor_loyalty,
    avg(same_platform) FILTER (is_move) AS platform_loyalty,
    avg(up) FILTER (is_move) AS upgrade_rate,
    avg(down) FILTER (is_move) AS downgrade_rate,
    avg(step) FILTER (is_move) AS mean_price_step,
    coalesce(sum(copies), 0) AS table_rows,
    weighted_avg(same_vendor, copies) AS row_vendor_loyalty,
    weighted_avg(same_platform, copies) AS row_platform_loyalty,
    weighted_avg(up, copies) AS row_upgrade_rate,
    weighted_avg(down, copies) AS row_downgrade_rate,
    weighted_avg(step, copies) AS row_mean_price_step
FROM outcomes GROUP BY job, dimension, value
