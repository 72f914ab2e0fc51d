-- Telco rows, once per non-null element of their carrier list.
SELECT * FROM (SELECT *, unnest(cellular_carriers) AS carrier FROM telco_profiles)
WHERE carrier IS NOT NULL
