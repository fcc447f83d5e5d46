-- The dimension keys that occur more than once or hold a null.
WITH keyed AS (
    SELECT 'wholesale_costs' AS table_name, sku, year_num, month_num, week_num,
           [if(isnan(wholesale_cost), NULL, wholesale_cost)] AS amounts
    FROM wholesale_costs
    UNION ALL BY NAME
    SELECT 'competitor_prices' AS table_name, sku, year_num, week_num,
           [ret_net_1_price, ret_net_2_price, ret_net_3_price] AS amounts
    FROM {{quote_rows}}
    UNION ALL BY NAME
    SELECT 'promo_weeks' AS table_name, sku, year_num, week_num,
           [if(isnan(discount), NULL, discount)] AS amounts
    FROM promo_weeks
    UNION ALL BY NAME
    SELECT 'sales_plan' AS table_name, sku, year_num, month_num, plan_units::VARCHAR AS details
    FROM sales_plan
    UNION ALL BY NAME
    SELECT 'sku_catalog' AS table_name, sku_id AS sku, to_json(sku_catalog)::VARCHAR AS details
    FROM sku_catalog
)
SELECT table_name, sku, year_num, month_num, week_num,
       list_count([sku, year_num, month_num, week_num])
           < CASE table_name WHEN 'sku_catalog' THEN 1 WHEN 'wholesale_costs' THEN 4 ELSE 3 END
           AS has_null_key,
       count(*) AS row_count, count(DISTINCT (amounts, details)) AS variant_count
FROM keyed
GROUP BY table_name, sku, year_num, month_num, week_num
HAVING row_count > 1 OR has_null_key
