WITH held AS (
    SELECT *, lower(trim(ifa, ' ')) AS loose FROM (${quality/source_ids})
), wanted AS (
    SELECT *, lower(trim(old_ifa, ' ')) AS loose, if(source = 'home', 202106, data_month) AS held_in
    FROM (
        SELECT DISTINCT
            market, data_month, old_ifa,
            unnest(['telco', 'affluence', 'lifestage', 'home']) AS source
        FROM device_pairs)
), found AS (
    SELECT w.*,
        EXISTS (
            FROM held h WHERE h.source = w.source AND h.market = w.market
                AND h.data_month = w.held_in AND h.ifa = w.old_ifa) AS exactly,
        EXISTS (
            FROM held h WHERE h.source = w.source AND h.market = w.market
                AND h.data_month = w.held_in AND h.loose = w.loose) AS loosely
    FROM wanted w
)
SELECT
    market, data_month, source, count(old_ifa) AS old_ids, count(*) FILTER (exactly) AS matched,
    count(*) FILTER (loosely) AS matched_loosely,
    count(*) FILTER (exactly) / nullif(count(old_ifa), 0) AS coverage
FROM found GROUP BY ALL
