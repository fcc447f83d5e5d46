-- The latest row of each SKU and week.
SELECT * EXCLUDE (loaded_at, loaded_on)
FROM {{quote_rows}}
WHERE sku IS NOT NULL AND year_num IS NOT NULL AND week_num IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sku, year_num, week_num
    ORDER BY loaded_at DESC, ret_net_1_price DESC NULLS LAST,
             ret_net_2_price DESC NULLS LAST, ret_net_3_price DESC NULLS LAST
) = 1
