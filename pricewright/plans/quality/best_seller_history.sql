-- The daily demand of the SKU with the most dated purchases.
SELECT dates, sku, num_purchases, num_purchases_lag1
FROM {{lagged_sku_days}}
WHERE sku = (
    SELECT sku FROM purchases WHERE dates IS NOT NULL AND sku IS NOT NULL
    GROUP BY sku ORDER BY count(*) DESC, sku LIMIT 1
)
