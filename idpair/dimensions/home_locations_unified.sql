SELECT
    market, ifa, data_month, left(home_geohash, 6) AS home_geohash6, region, district, area,
    count(*) OVER (PARTITION BY market, ifa) AS candidates
FROM (${sources/homes})
WHERE ifa IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY market, ifa
    ORDER BY data_month DESC, home_total_days DESC NULLS LAST, home_geohash DESC NULLS LAST,
        region DESC NULLS LAST, district DESC NULLS LAST, area DESC NULLS LAST) = 1
