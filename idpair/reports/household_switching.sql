WITH members AS (
    SELECT DISTINCT market, household_id, ifa AS owner FROM (${dimensions/household_member_rows})
    WHERE ifa <> '00000000-0000-0000-0000-000000000000'
), moves AS MATERIALIZED (
    SELECT * FROM members LEFT JOIN (${operators/switches}) USING (market, owner)
), marked AS (
    SELECT m.*, m.old_name <> m.new_name AND EXISTS (
        FROM moves other
        WHERE other.market = m.market AND other.household_id = m.household_id
            AND other.old_name = m.new_name AND other.owner <> m.owner
            AND other.data_month <= m.data_month) AS handed
    FROM moves m
)
SELECT
    market, household_id, count(DISTINCT owner) AS member_ids, count(switch_id) AS switches,
    count(DISTINCT new_vendor) AS new_vendors, count(*) FILTER (handed) AS handed_down
FROM (SELECT DISTINCT market, household_id FROM households WHERE household_id IS NOT NULL)
LEFT JOIN marked USING (market, household_id)
GROUP BY ALL
