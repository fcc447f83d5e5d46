-- Each SKU's seven latest SKU-days.
SELECT sku, (row_number() OVER (PARTITION BY sku ORDER BY dates DESC))::INT AS lag_no,
       dates, num_purchases, price
FROM {{sku_days}}
QUALIFY lag_no <= 7
