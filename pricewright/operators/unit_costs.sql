-- The highest cost of a SKU in a week of a month.
SELECT sku, year_num, month_num, week_num,
       max(if(isnan(wholesale_cost), NULL, wholesale_cost)) AS wholesale_cost
FROM wholesale_costs
GROUP BY ALL
