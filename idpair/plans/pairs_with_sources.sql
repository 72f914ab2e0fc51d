WITH months(data_month) AS (VALUES (202101), (202102), (202103)),
${plans/my_inputs}
SELECT * EXCLUDE (carrier_list), carrier_list AS cellular_carriers
FROM (${plans/reported_devices}) ${plans/my_source_joins}
