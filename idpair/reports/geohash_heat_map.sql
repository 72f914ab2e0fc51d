WITH cells AS (
    SELECT DISTINCT market, ifa AS owner, left(home_geohash, cell_length) AS cell, cell_length
    FROM (SELECT *, unnest([4, 5, 6]) AS cell_length FROM (${sources/homes}))
    WHERE data_month = 202106 AND length(home_geohash) >= cell_length
), counted AS (
    SELECT market, cell, cell_length, new_vendor, count(*) AS n
    FROM (${operators/switches}) JOIN cells USING (market, owner) GROUP BY ALL
)
SELECT
    market, cell, cell_length, sum(n)::BIGINT AS switches,
    first(new_vendor ORDER BY n DESC, new_vendor) FILTER (new_vendor IS NOT NULL) AS top_vendor,
    coalesce(max(n) FILTER (new_vendor IS NOT NULL), 0) AS top_switches
FROM counted GROUP BY ALL
