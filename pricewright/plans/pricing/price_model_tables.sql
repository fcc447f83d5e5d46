-- The rows of the price model's two lookup tables.
SELECT 'rival_stats' AS model_table, sku, year_num, week_num,
       mean_canc_price, min_canc_price, max_canc_price
FROM {{quote_rows}}
UNION ALL BY NAME
SELECT 'last_price' AS model_table, * FROM {{last_prices}}
