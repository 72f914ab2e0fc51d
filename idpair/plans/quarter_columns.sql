-- The select list that flattens a pair of the first quarter and numbers its month.
old_ifa, new_ifa,
${operators/old_device_columns},
data_month - 202100 AS month,
${operators/new_device_columns},
${operators/cleaned_years}
