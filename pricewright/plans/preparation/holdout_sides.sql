-- Each train-set row's side of the November 2019 split, and its missing features.
WITH listed AS (
    SELECT dates, sku, num_purchases, year_num, month_num, hot_indicators,
           [*COLUMNS(* EXCLUDE (dates, sku, num_purchases, creation_date, expiration_date,
                                hot_indicators))] AS numbers,
           (SELECT count(*) FROM {{catalog_indicators}}) AS indicators
    FROM {{demand_features}}
)
SELECT dates, sku, if(year_num = 2019 AND month_num = 11, 'validation', 'train') AS split_name,
       num_purchases AS label_value, (len(numbers) + indicators)::INT AS feature_count,
       (len(numbers) - list_count(numbers) + if(hot_indicators IS NULL, indicators, 0))::INT
           AS null_features
FROM listed
