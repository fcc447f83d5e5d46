-- The SKU-days that the loads from November 2019 on reach, directly or through a lag.
WITH arrivals AS (
    SELECT dates, sku, bool_or(is_new) AS has_new, bool_and(is_new) AS all_new
    FROM (SELECT *, epoch_us(loaded_at) >= epoch_us(TIMESTAMP '2019-11-01') AS is_new
          FROM purchases)
    GROUP BY ALL
)
SELECT dates, sku, if(all_new, 'inserted', 'updated') AS merge_action, num_purchases, price,
       COLUMNS('_lag\d$')
FROM {{lagged_sku_days}} JOIN arrivals USING (dates, sku)
QUALIFY bool_or(has_new) OVER (PARTITION BY sku ORDER BY dates ROWS 7 PRECEDING)
