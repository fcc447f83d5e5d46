-- The train set: each SKU-day with every combination of its dimension rows.
SELECT dates, sku, num_purchases, year_num, month_num, day_num, week_num,
       creation_date, expiration_date, creation_expiration_days, hot_indicators,
       ret_net_1_price, ret_net_2_price, ret_net_3_price,
       if(isnan(discount), NULL, discount) AS discount, plan_units,
       if(isnan(wholesale_cost), NULL, wholesale_cost) AS wholesale_cost,
       price, mean_canc_price, min_canc_price, max_canc_price,
       price - min_canc_price AS price_minus_min_canc_price,
       price - max_canc_price AS price_minus_max_canc_price,
       price - mean_canc_price AS price_minus_mean_canc_price,
       price / nullif(min_canc_price, 0) AS price_div_min_canc_price,
       price / nullif(max_canc_price, 0) AS price_div_max_canc_price,
       price / nullif(mean_canc_price, 0) AS price_div_mean_canc_price,
       price * if(isnan(discount), NULL, discount) AS promo_price,
       (dates - creation_date)::INT AS date_creation_date,
       (expiration_date - dates)::INT AS expiration_dates_date,
       COLUMNS('_lag\d$')
FROM {{lagged_sku_days}}
LEFT JOIN {{encoded_catalog}} USING (sku)
LEFT JOIN {{quote_rows}} USING (sku, year_num, week_num)
LEFT JOIN promo_weeks USING (sku, year_num, week_num)
LEFT JOIN sales_plan USING (sku, year_num, month_num)
LEFT JOIN wholesale_costs USING (sku, year_num, month_num, week_num)
