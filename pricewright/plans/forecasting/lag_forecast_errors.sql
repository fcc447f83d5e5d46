-- The errors of three lag-based forecasts in November 2019.
WITH forecasts AS (
    SELECT year_num, month_num, num_purchases, unnest(['lag1', 'lag7', 'lag_mean']) AS forecast,
           unnest([lag(num_purchases, 1) OVER w, lag(num_purchases, 7) OVER w,
                   avg(num_purchases) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)])
               - num_purchases AS miss
    FROM {{sku_days}}
    WINDOW w AS (PARTITION BY sku ORDER BY dates)
)
SELECT forecast, count(miss) AS scored_rows, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
       sum(abs(miss)) / nullif(sum(num_purchases), 0) AS custom_metric
FROM (VALUES ('lag1'), ('lag7'), ('lag_mean')) names (forecast)
LEFT JOIN (FROM forecasts WHERE year_num = 2019 AND month_num = 11 AND miss IS NOT NULL)
    USING (forecast)
GROUP BY forecast
