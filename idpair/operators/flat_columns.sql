-- The select list that flattens a pair row with its own devices.
market, data_month, old_ifa, new_ifa,
${operators/old_device_columns},
${operators/new_device_columns},
${operators/cleaned_years}
