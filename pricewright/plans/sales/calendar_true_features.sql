-- Lags and rolling means over every calendar day of each SKU.
WITH days AS {{sku_days}},
calendar AS (
    SELECT sku, unnest(generate_series(min(dates), max(dates), INTERVAL 1 DAY))::DATE AS dates
    FROM days
    GROUP BY sku
),
dense AS (
    SELECT dates, sku, coalesce(num_purchases, 0) AS num_purchases, price
    FROM calendar LEFT JOIN days USING (sku, dates)
)
SELECT dates, sku, num_purchases, last_value(price IGNORE NULLS) OVER w AS last_price,
       lag(num_purchases, 1) OVER w AS purchases_1d_ago,
       lag(num_purchases, 7) OVER w AS purchases_7d_ago,
       avg(num_purchases) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS mean_7d,
       avg(num_purchases) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS mean_28d
FROM dense
WINDOW w AS (PARTITION BY sku ORDER BY dates)
