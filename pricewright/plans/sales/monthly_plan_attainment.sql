-- Each SKU's monthly units against its target.
WITH targets AS (
    SELECT sku, year_num, month_num, max(plan_units) AS plan_units
    FROM sales_plan
    WHERE sku IS NOT NULL AND year_num IS NOT NULL AND month_num IS NOT NULL
    GROUP BY ALL
),
progress AS (
    SELECT *, sum(num_purchases) OVER (PARTITION BY sku, year_num, month_num ORDER BY dates) AS sold
    FROM {{sku_days}}
)
SELECT sku, year_num, month_num, coalesce(sum(num_purchases), 0)::BIGINT AS units, plan_units,
       CASE WHEN plan_units > 0 THEN units / plan_units END AS attainment,
       min(dates) FILTER (plan_units > 0 AND sold >= plan_units) AS reached_on
FROM progress FULL JOIN targets USING (sku, year_num, month_num)
GROUP BY sku, year_num, month_num, plan_units
