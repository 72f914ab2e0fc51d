SELECT *, count(*)::DOUBLE AS copies FROM (${plans/wide_table_my_quarter}) GROUP BY ALL
