-- Each SKU's latest day with a price, that day's mean price and its number of prices.
SELECT sku, last_day, avg(price) FILTER (dates = last_day) AS last_train_price,
       count(price) FILTER (dates = last_day) AS priced_rows
FROM (
    SELECT *, max(dates) FILTER (price IS NOT NULL) OVER (PARTITION BY sku) AS last_day
    FROM {{clean_purchases}}
    WHERE dates IS NOT NULL AND sku IS NOT NULL
)
GROUP BY ALL
