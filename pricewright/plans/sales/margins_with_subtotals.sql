-- Revenue, cost and margin by category and month, by category, and overall.
SELECT ['category_month', 'category', NULL, 'total'][grouping(category, month_start) + 1] AS grain,
       category, month_start,
       coalesce(sum(num_purchases) FILTER (covered), 0)::BIGINT AS units,
       coalesce(sum(num_purchases * price) FILTER (covered), 0) AS revenue,
       coalesce(sum(num_purchases * wholesale_cost) FILTER (covered), 0) AS total_cost,
       revenue - total_cost AS margin,
       coalesce(sum(num_purchases) FILTER (NOT covered), 0)::BIGINT AS uncovered_units
FROM (
    SELECT *, date_trunc('month', dates)::DATE AS month_start,
           price IS NOT NULL AND wholesale_cost IS NOT NULL AS covered
    FROM {{sku_days}}
    LEFT JOIN {{unit_costs}} USING (sku, year_num, month_num, week_num)
    LEFT JOIN {{products}} USING (sku)
)
GROUP BY ROLLUP (category, month_start)
