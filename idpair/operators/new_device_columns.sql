-- The fields of the new device that are copied.
device_new.device_vendor AS new_device_vendor,
device_new.device_name AS new_device_name,
device_new.device_manufacturer AS new_device_manufacturer,
device_new.device_model AS new_device_model,
device_new.platform AS new_platform,
device_new.major_os AS new_major_os,
device_new.device_category AS new_device_category,
device_new.price AS new_price,
device_new.pricegrade AS new_pricegrade
