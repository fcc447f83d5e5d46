-- Category and lifetime of each SKU in the catalog.
SELECT sku_id AS sku, min(ui1_code) AS category,
       min(creation_date) AS creation_date, max(expiration_date) AS expiration_date
FROM sku_catalog
WHERE sku_id IS NOT NULL
GROUP BY ALL
