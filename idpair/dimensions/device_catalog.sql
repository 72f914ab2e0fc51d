WITH sightings AS (
    SELECT
        side, lower(trim(d.device_vendor, ' ')) AS vendor, lower(trim(d.device_model, ' ')) AS model,
        d.device_name AS name, d.price AS price,
        regexp_replace(d.device_year_of_release, '[a-z_]', '', 'g') AS released
    FROM (
        SELECT 'old' AS side, device_old AS d FROM device_pairs
        UNION ALL SELECT 'new', device_new FROM device_pairs)
), counted AS (
    SELECT *,
        count(*) OVER (PARTITION BY vendor, model, name) AS name_votes,
        count(*) OVER (PARTITION BY vendor, model, released) AS year_votes
    FROM sightings WHERE vendor <> '' AND model <> ''
)
SELECT
    vendor, model,
    first(name ORDER BY name_votes DESC, name) FILTER (name IS NOT NULL) AS device_name,
    (first(released ORDER BY year_votes DESC, released)
        FILTER (regexp_full_match(released, '[0-9]{4}')))::INTEGER AS release_year,
    min(price) FILTER (isfinite(price) AND price > 0) AS min_price,
    max(price) FILTER (isfinite(price) AND price > 0) AS max_price,
    count(*) FILTER (side = 'old') AS as_old, count(*) FILTER (side = 'new') AS as_new
FROM counted GROUP BY vendor, model
