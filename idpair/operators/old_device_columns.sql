-- The fields of the old device that are copied.
device_old.device_vendor AS old_device_vendor,
device_old.device_name AS old_device_name,
device_old.device_manufacturer AS old_device_manufacturer,
device_old.device_model AS old_device_model,
device_old.platform AS old_platform,
device_old.major_os AS old_major_os,
device_old.device_category AS old_device_category,
device_old.price AS old_price,
device_old.pricegrade AS old_pricegrade
