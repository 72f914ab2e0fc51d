WITH months(data_month) AS (VALUES (202101), (202102), (202103)),
${plans/my_inputs}
SELECT * EXCLUDE (lifestage, carrier_list),
    unnest(if(len(carrier_list) > 0, carrier_list, [NULL])) AS cellular_carriers
FROM (SELECT ${plans/quarter_columns} FROM pairs) ${plans/my_source_joins}
