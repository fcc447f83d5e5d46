-- Every row of rival prices, with NaN read as null, and its statistics.
SELECT *,
       (ret_net_1_price + ret_net_2_price + ret_net_3_price) / 3 AS mean_canc_price,
       least(ret_net_1_price, ret_net_2_price, ret_net_3_price) AS min_canc_price,
       greatest(ret_net_1_price, ret_net_2_price, ret_net_3_price) AS max_canc_price,
       make_timestamp(epoch_us(loaded_at))::DATE AS loaded_on
FROM (
    SELECT * REPLACE (if(isnan(ret_net_1_price), NULL, ret_net_1_price) AS ret_net_1_price,
                      if(isnan(ret_net_2_price), NULL, ret_net_2_price) AS ret_net_2_price,
                      if(isnan(ret_net_3_price), NULL, ret_net_3_price) AS ret_net_3_price)
    FROM competitor_prices
)
