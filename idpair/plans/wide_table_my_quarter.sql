WITH months(data_month) AS (VALUES (202101), (202102), (202103)),
${plans/my_inputs},
combined AS (
    SELECT * EXCLUDE (lifestage) FROM (${plans/reported_devices}) ${plans/my_source_joins}
)
${plans/pooled_carriers}
