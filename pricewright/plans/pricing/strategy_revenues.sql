-- What each strategy would have charged per SKU in November 2019, beside what was paid.
WITH days AS (SELECT * FROM {{sku_days}} WHERE price IS NOT NULL),
fallbacks AS (
    SELECT sku, arg_max(price, dates) AS fallback
    FROM days
    WHERE dates < DATE '2019-11-01'
    GROUP BY sku
),
offers AS (
    SELECT dates, sku, num_purchases, price,
           avg(coalesce(min_canc_price * 0.99, fallback)) AS min_related,
           avg(coalesce(max_canc_price * 0.99, fallback)) AS max_related,
           avg(coalesce(mean_canc_price, fallback)) AS mean
    FROM days
    LEFT JOIN {{quote_rows}} USING (sku, year_num, week_num)
    LEFT JOIN fallbacks USING (sku)
    WHERE year_num = 2019 AND month_num = 11
    GROUP BY ALL
)
SELECT strategy, sku, count(*) AS sku_days, sum(num_purchases)::BIGINT AS units,
       sum(num_purchases * price) AS actual_revenue, sum(num_purchases * offer) AS strategy_revenue,
       avg(abs(offer - price)) AS mean_abs_gap
FROM (UNPIVOT offers ON min_related, max_related, mean INTO NAME strategy VALUE offer)
GROUP BY ALL
