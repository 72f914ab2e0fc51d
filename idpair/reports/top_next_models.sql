SELECT
    market, old_name,
    (row_number() OVER (PARTITION BY market, old_name ORDER BY count(*) DESC, new_name))::INTEGER
        AS place,
    new_name, count(*) AS switches,
    count(*) / sum(count(*)) OVER (PARTITION BY market, old_name) AS share
FROM (${operators/switches})
WHERE old_name <> new_name
GROUP BY market, old_name, new_name
QUALIFY place <= 5
