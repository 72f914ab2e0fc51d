SELECT * FROM (${plans/wide_table_my_quarter})
QUALIFY old_ifa IS NULL OR count(*) OVER (PARTITION BY old_ifa) <= 1000
