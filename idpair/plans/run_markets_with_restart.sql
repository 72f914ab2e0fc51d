SELECT
    'wide_table_my_month' AS job, true AS skipped, count(*) AS output_rows,
    count(cellular_carriers) AS carrier_rows, count(DISTINCT old_ifa) AS old_ids
FROM (${plans/wide_table_my_month})
UNION ALL
SELECT 'wide_table_my_quarter', false, count(*), count(cellular_carriers), count(DISTINCT old_ifa)
FROM (${plans/wide_table_my_quarter})
UNION ALL
SELECT 'wide_table_th_quarter', false, count(*), count(cellular_carriers), count(DISTINCT old_ifa)
FROM (${plans/wide_table_th_quarter})
