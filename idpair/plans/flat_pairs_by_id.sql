WITH months(data_month) AS (VALUES (202101), (202102), (202103)),
${plans/my_inputs}
${plans/reported_devices}
