SELECT
${operators/flat_columns}
FROM device_pairs
