-- How many SKU-days of each month find each dimension, and the train rows that they become.
WITH matches AS (
    SELECT year_num, month_num,
           (SELECT count(*) FROM sku_catalog t WHERE t.sku_id = d.sku) AS products,
           (SELECT count(*) FROM competitor_prices t
            WHERE t.sku = d.sku AND t.year_num = d.year_num AND t.week_num = d.week_num) AS quotes,
           (SELECT count(*) FROM promo_weeks t
            WHERE t.sku = d.sku AND t.year_num = d.year_num AND t.week_num = d.week_num) AS promos,
           (SELECT count(*) FROM sales_plan t
            WHERE t.sku = d.sku AND t.year_num = d.year_num AND t.month_num = d.month_num) AS plans,
           (SELECT count(*) FROM wholesale_costs t
            WHERE t.sku = d.sku AND t.year_num = d.year_num AND t.month_num = d.month_num
              AND t.week_num = d.week_num) AS costs
    FROM {{sku_days}} d
)
SELECT year_num, month_num, count(*) AS sku_days,
       count(*) FILTER (products > 0) AS with_catalog,
       count(*) FILTER (quotes > 0) AS with_competitors,
       count(*) FILTER (promos > 0) AS with_promo,
       count(*) FILTER (plans > 0) AS with_plan,
       count(*) FILTER (costs > 0) AS with_wholesale,
       any_value(train_rows) AS train_rows
FROM matches
JOIN (SELECT year_num, month_num, count(*) AS train_rows FROM {{demand_features}} GROUP BY ALL)
    USING (year_num, month_num)
GROUP BY ALL
