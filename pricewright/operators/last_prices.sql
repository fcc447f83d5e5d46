-- Each SKU's mean price on its latest day that has one.
SELECT sku, arg_max(price, dates) FILTER (price IS NOT NULL) AS last_train_price
FROM {{sku_days}}
GROUP BY sku
