-- SKU-days with the values of the seven previous selling days.
SELECT *,
       lag(price, 1) OVER w AS price_lag1, lag(num_purchases, 1) OVER w AS num_purchases_lag1,
       lag(price, 2) OVER w AS price_lag2, lag(num_purchases, 2) OVER w AS num_purchases_lag2,
       lag(price, 3) OVER w AS price_lag3, lag(num_purchases, 3) OVER w AS num_purchases_lag3,
       lag(price, 4) OVER w AS price_lag4, lag(num_purchases, 4) OVER w AS num_purchases_lag4,
       lag(price, 5) OVER w AS price_lag5, lag(num_purchases, 5) OVER w AS num_purchases_lag5,
       lag(price, 6) OVER w AS price_lag6, lag(num_purchases, 6) OVER w AS num_purchases_lag6,
       lag(price, 7) OVER w AS price_lag7, lag(num_purchases, 7) OVER w AS num_purchases_lag7
FROM {{sku_days}}
WINDOW w AS (PARTITION BY sku ORDER BY dates)
