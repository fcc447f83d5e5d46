-- Own prices over each rival's, weighted by units, per category and month.
SELECT category, year_num, month_num, rival, count(*) AS sku_days,
       count(*) FILTER (price - quote > 0.000001) AS dearer_days,
       sum(num_purchases * price) / sum(num_purchases * quote) AS price_index
FROM {{sku_days}}
JOIN {{rival_quotes}} USING (sku, year_num, week_num)
LEFT JOIN {{products}} USING (sku)
WHERE price > 0 AND num_purchases > 0
GROUP BY ALL
