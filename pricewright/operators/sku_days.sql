-- Demand and mean price of each SKU on each day on which it sold.
SELECT dates, sku, count(user_id) AS num_purchases, avg(price) AS price,
       year_num, month_num, day(dates)::INT AS day_num, week_num
FROM {{clean_purchases}}
WHERE dates IS NOT NULL AND sku IS NOT NULL
GROUP BY ALL
