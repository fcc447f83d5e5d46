-- Every catalog row with its lifespan and the indicators that it sets.
SELECT sku_id AS sku, creation_date, expiration_date,
       (expiration_date - creation_date)::INT AS creation_expiration_days,
       list_filter(['fincode_' || nullif(fincode, ''), 'ui1_code_' || nullif(ui1_code, ''),
                    'vendor_' || nullif(vendor, ''), 'brand_code_' || nullif(brand_code, '')],
                   lambda name: name IS NOT NULL) AS hot_indicators,
       (SELECT count(*)::INT FROM {{catalog_indicators}}) AS indicator_count
FROM sku_catalog
