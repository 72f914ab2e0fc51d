regexp_replace(device_old.device_year_of_release, '[a-z_]', '', 'g') AS old_device_year_of_mfg,
regexp_replace(device_new.device_year_of_release, '[a-z_]', '', 'g') AS new_device_year_of_mfg
