WITH months(data_month) AS (VALUES (202101)),
${plans/my_inputs},
combined AS (
    SELECT * EXCLUDE (month, lifestage) FROM (${plans/reported_devices}) ${plans/my_source_joins}
)
${plans/pooled_carriers}
