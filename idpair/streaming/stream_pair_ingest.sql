SELECT DISTINCT * FROM (${plans/flat_pairs_by_row})
