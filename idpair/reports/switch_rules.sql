WITH moves AS MATERIALIZED (
    SELECT * FROM (${operators/switches}) WHERE new_vendor IS NOT NULL
), owner_items AS (
    SELECT market, data_month, ifa AS owner, 'age=' || age_cat AS item FROM telco_profiles
    UNION SELECT market, data_month, ifa, 'carrier=' || carrier FROM (${sources/carrier_rows})
    UNION SELECT market, data_month, ifa, 'lifestage=' || lifestage FROM lifestage_lists
), held AS (
    SELECT switch_id, 'vendor=' || old_vendor AS item FROM moves
    UNION SELECT switch_id, 'grade=' || device_old.pricegrade FROM moves
    UNION SELECT switch_id, item FROM moves JOIN owner_items USING (market, data_month, owner)
), item_sets AS (
    SELECT switch_id, [item] AS item_set FROM held WHERE item IS NOT NULL
    UNION ALL
    SELECT switch_id, [a.item, b.item] FROM held a JOIN held b USING (switch_id)
    WHERE a.item < b.item
    UNION ALL
    SELECT switch_id, [a.item, b.item, c.item]
    FROM held a JOIN held b USING (switch_id) JOIN held c USING (switch_id)
    WHERE a.item < b.item AND b.item < c.item
), rules AS (
    SELECT
        market, item_set, new_vendor, count(*) AS support,
        count(*) / sum(count(*)) OVER (PARTITION BY market, item_set) AS confidence
    FROM item_sets JOIN moves USING (switch_id) GROUP BY market, item_set, new_vendor
), totals AS (
    SELECT market, new_vendor, count(*) AS chosen, sum(count(*)) OVER (PARTITION BY market) AS total
    FROM moves GROUP BY market, new_vendor
)
SELECT
    market, array_to_string(item_set, '|') AS items, new_vendor, support, confidence,
    confidence / (chosen / total) AS lift
FROM rules JOIN totals USING (market, new_vendor)
WHERE support >= 5 AND support * 200 >= total
