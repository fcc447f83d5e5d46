-- The different prices of each SKU-day.
SELECT dates, sku, count(DISTINCT price) AS diff_price,
       min(price) AS min_price, max(price) AS max_price
FROM {{clean_purchases}}
WHERE dates IS NOT NULL AND sku IS NOT NULL
GROUP BY ALL
