WITH moves AS (
    SELECT
        market, device_old.platform AS old_platform, device_new.platform AS new_platform,
        nullif(regexp_extract(device_old.major_os, '[0-9]+'), '')::HUGEINT AS old_version,
        nullif(regexp_extract(device_new.major_os, '[0-9]+'), '')::HUGEINT AS new_version
    FROM (${operators/switches})
), counted AS (
    SELECT
        market, old_platform, new_platform, count(*) AS switches,
        count(*) FILTER (new_version > old_version) AS newer,
        count(*) FILTER (new_version = old_version) AS same,
        count(*) FILTER (new_version < old_version) AS older
    FROM moves WHERE old_platform IS NOT NULL AND new_platform IS NOT NULL GROUP BY ALL
)
SELECT
    c.market, c.old_platform, c.new_platform, c.switches,
    c.switches - coalesce(back.switches, 0) AS net_switches,
    if(c.old_platform = c.new_platform, c.newer, NULL) AS newer_os,
    if(c.old_platform = c.new_platform, c.same, NULL) AS same_os,
    if(c.old_platform = c.new_platform, c.older, NULL) AS older_os
FROM counted c LEFT JOIN counted back ON back.market = c.market
    AND back.old_platform = c.new_platform AND back.new_platform = c.old_platform
