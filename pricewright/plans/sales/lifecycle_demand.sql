-- Demand and price by 30-day period of age and of time to expiry.
SELECT axis,
       CASE WHEN span IS NOT NULL
            THEN least(24, greatest(-1, floor(span / 30)))::INT END AS period_no,
       count(*) AS sku_days, count(DISTINCT sku) AS skus, sum(num_purchases)::BIGINT AS units,
       avg(price) AS mean_price
FROM (
    SELECT *, unnest(['age', 'to_expiry']) AS axis,
           unnest([dates - creation_date, expiration_date - dates]) AS span
    FROM {{sku_days}} LEFT JOIN {{products}} USING (sku)
)
GROUP BY ALL
