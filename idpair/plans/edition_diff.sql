WITH earlier AS (
    WITH device_pairs AS (FROM main.device_pairs WHERE landed_at < TIMESTAMP '2021-04-08'),
        telco_profiles AS (FROM main.telco_profiles WHERE landed_at < TIMESTAMP '2021-04-08'),
        affluence_bands AS (FROM main.affluence_bands WHERE landed_at < TIMESTAMP '2021-04-08')
    FROM (${plans/wide_table_my_quarter})
), copies AS MATERIALIZED (
    SELECT * EXCLUDE (later), count(*) FILTER (NOT later) AS before, count(*) FILTER (later) AS after
    FROM (SELECT *, false AS later FROM earlier
          UNION ALL SELECT *, true FROM (${plans/wide_table_my_quarter}))
    GROUP BY ALL
), cells AS (
    SELECT old_ifa AS id, before, after, COLUMNS(* EXCLUDE (before, after))::VARCHAR FROM copies
), one_sided AS (
    SELECT id, name
    FROM cells UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (id, before, after))))
    GROUP BY id, name, value HAVING max(before) = 0 OR max(after) = 0
), changed AS (
    SELECT
        old_ifa, sum(before)::BIGINT AS rows_before, sum(after)::BIGINT AS rows_after,
        sum(greatest(after - before, 0))::BIGINT AS rows_added,
        sum(greatest(before - after, 0))::BIGINT AS rows_removed
    FROM copies GROUP BY old_ifa HAVING rows_added + rows_removed > 0
)
SELECT
    changed.*,
    if(rows_before > 0 AND rows_after > 0,
       (SELECT coalesce(string_agg(DISTINCT name, ',' ORDER BY name), '')
        FROM one_sided WHERE id IS NOT DISTINCT FROM old_ifa),
       NULL) AS changed_columns
FROM changed
