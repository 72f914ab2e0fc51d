WITH RECURSIVE ends AS (
    SELECT old_ifa AS a, new_ifa AS b FROM device_pairs
    UNION SELECT new_ifa, old_ifa FROM device_pairs
), reached(ifa, other) AS (
    SELECT a, a FROM ends WHERE a <> '00000000-0000-0000-0000-000000000000'
    UNION
    SELECT ifa, b FROM reached JOIN ends ON a = other
    WHERE b <> '00000000-0000-0000-0000-000000000000'
)
SELECT ifa, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ifa
