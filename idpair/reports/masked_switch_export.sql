WITH RECURSIVE owners AS (
    SELECT DISTINCT market, data_month, old_ifa AS owner, gender, age_cat, home_geohash6
    FROM (${plans/wide_table_month_aligned})
), steps AS (
    SELECT
        market, data_month, old_vendor, new_vendor, gender, age_cat, owner,
        coalesce(home_geohash6, '') AS home, NULL::VARCHAR AS cell, 6 AS length
    FROM (${operators/switches}) LEFT JOIN owners USING (market, data_month, owner)
    UNION ALL
    SELECT * REPLACE (
        coalesce(cell, if(
            count(DISTINCT owner) OVER (
                PARTITION BY market, gender, age_cat, left(home, length), cell IS NULL) >= 5,
            left(home, length), NULL)) AS cell,
        length - 1 AS length)
    FROM steps WHERE length >= 0
)
SELECT
    market, data_month, old_vendor, new_vendor, if(cell IS NULL, NULL, gender) AS gender,
    if(cell IS NULL, NULL, age_cat) AS age_cat, cell, cell IS NULL AS suppressed
FROM steps WHERE length < 0
