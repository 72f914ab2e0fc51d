-- Chains are walked backwards from their ends; an id that is never reached leads into a loop.
WITH RECURSIVE successors AS (
    SELECT old_ifa, first(new_ifa ORDER BY data_month DESC, landed_at DESC, new_ifa DESC) AS next_ifa
    FROM device_pairs
    WHERE old_ifa <> new_ifa AND '00000000-0000-0000-0000-000000000000' NOT IN (old_ifa, new_ifa)
    GROUP BY old_ifa
), resolved(old_ifa, current_ifa, hops) AS (
    SELECT old_ifa, next_ifa, 1 FROM successors
    WHERE next_ifa NOT IN (SELECT old_ifa FROM successors)
    UNION ALL
    SELECT s.old_ifa, r.current_ifa, r.hops + 1
    FROM successors s JOIN resolved r ON s.next_ifa = r.old_ifa
)
SELECT old_ifa, current_ifa, hops, hops IS NULL AS ends_in_loop
FROM successors LEFT JOIN resolved USING (old_ifa)
