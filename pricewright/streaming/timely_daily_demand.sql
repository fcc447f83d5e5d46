-- Daily demand over the purchases that were loaded within seven days.
SELECT dates, sku, count(user_id) AS num_purchases, avg(price) AS price
FROM {{clean_purchases}}
WHERE sku IS NOT NULL AND make_timestamp(epoch_us(loaded_at))::DATE - dates <= 7
GROUP BY ALL
