WITH lists AS (
    SELECT market, data_month, lifestage, list(DISTINCT ifa) AS ids
    FROM lifestage_lists WHERE ifa IS NOT NULL GROUP BY ALL
)
SELECT
    market, data_month, a.lifestage AS list_a, b.lifestage AS list_b,
    len(a.ids) AS ids_a, len(b.ids) AS ids_b, len(list_intersect(a.ids, b.ids)) AS ids_both,
    ids_both / (ids_a + ids_b - ids_both) AS jaccard
FROM lists a JOIN lists b USING (market, data_month)
WHERE a.lifestage < b.lifestage
