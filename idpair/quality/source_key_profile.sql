WITH ids AS (SELECT *, count(*) AS n FROM (${quality/source_ids}) GROUP BY ALL)
SELECT
    source, market, data_month, sum(n)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (ifa IS NULL), 0)::BIGINT AS null_ids,
    count(ifa) AS distinct_ids, count(ifa) FILTER (n > 1) AS repeated_ids,
    first(ifa ORDER BY n DESC, ifa) FILTER (ifa IS NOT NULL) AS top_id,
    coalesce(max(n) FILTER (ifa IS NOT NULL), 0) AS top_rows
FROM ids GROUP BY ALL
