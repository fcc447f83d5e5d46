-- The least-squares line of log demand on log price, per SKU.
WITH fits AS (
    SELECT sku, count(*) AS sku_days,
           CASE WHEN count(DISTINCT num_purchases) > 1 AND max(price) - min(price) >= 0.01
                THEN [regr_slope(y, x), regr_intercept(y, x), corr(y, x) ^ 2] END AS estimates
    FROM (
        SELECT *, ln(num_purchases) AS y, ln(price) AS x
        FROM {{sku_days}}
        WHERE num_purchases > 0 AND price > 0
    )
    GROUP BY sku
)
SELECT sku, sku_days, cleaned[1] AS elasticity, cleaned[2] AS intercept, cleaned[3] AS r_squared
FROM (SELECT *, [if(abs(e) <= 1e-9, 0, e) FOR e IN estimates] AS cleaned FROM fits)
