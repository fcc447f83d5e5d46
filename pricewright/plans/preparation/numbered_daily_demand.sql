-- The SKU-days with their place in order of day and SKU.
SELECT row_number() OVER (ORDER BY dates, sku) AS row_no, dates, sku, num_purchases, price
FROM {{sku_days}}
