WITH jobs(job, market, first_month, last_month, first_list, last_list, has_affluence) AS (
    VALUES
        ('wide_table_my_month', 'MY', 202101, 202101, 202101, 202101, true),
        ('wide_table_my_quarter', 'MY', 202101, 202103, 202101, 202103, true),
        ('wide_table_th_quarter', 'TH', 202101, 202103, 202011, 202101, false)
), pairs AS (
    SELECT
        job, old_ifa,
        if(old_ifa IS NULL, 1, count(*) OVER (PARTITION BY job, old_ifa))::DOUBLE
            * if(new_ifa IS NULL, 1, count(*) OVER (PARTITION BY job, new_ifa)) AS flat
    FROM jobs JOIN device_pairs USING (market) WHERE data_month BETWEEN first_month AND last_month
), ids AS (
    SELECT job, old_ifa AS ifa, count(*) AS pair_rows, sum(flat) AS flat_rows
    FROM pairs GROUP BY ALL
), telco AS (
    SELECT job, ifa, count(*) AS profiles, sum(len(cellular_carriers))::DOUBLE AS elements
    FROM jobs JOIN telco_profiles USING (market)
    WHERE data_month BETWEEN first_month AND last_month GROUP BY ALL
), bands AS (
    SELECT job, ifa, count(*) AS n FROM jobs JOIN affluence_bands USING (market)
    WHERE has_affluence AND data_month BETWEEN first_month AND last_month GROUP BY ALL
), lists AS (
    SELECT job, ifa, count(*) AS n FROM jobs JOIN lifestage_lists USING (market)
    WHERE data_month BETWEEN first_list AND last_list GROUP BY ALL
), homes AS (
    SELECT job, ifa, count(*) AS n FROM jobs JOIN (${sources/homes}) USING (market)
    WHERE data_month = 202106 GROUP BY ALL
), sizes AS (
    SELECT
        ids.*, coalesce(profiles, 1) AS profiles, coalesce(elements, 0) AS elements,
        flat_rows * coalesce(bands.n, 1) * coalesce(lists.n, 1) * coalesce(homes.n, 1) AS m
    FROM ids
    LEFT JOIN telco USING (job, ifa) LEFT JOIN bands USING (job, ifa)
    LEFT JOIN lists USING (job, ifa) LEFT JOIN homes USING (job, ifa)
)
SELECT
    job, ifa AS old_ifa, pair_rows, flat_rows, m * profiles AS enriched_rows,
    m * profiles * greatest(1, m * elements) AS output_rows
FROM sizes
