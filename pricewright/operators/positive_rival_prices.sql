-- One row per positive price of a rival in a row with a complete key.
SELECT *
FROM (
    SELECT sku, year_num, week_num, loaded_on, unnest([1, 2, 3]) AS rival,
           unnest([ret_net_1_price, ret_net_2_price, ret_net_3_price]) AS rival_price
    FROM {{quote_rows}}
    WHERE sku IS NOT NULL AND year_num IS NOT NULL AND week_num IS NOT NULL
)
WHERE rival_price > 0
