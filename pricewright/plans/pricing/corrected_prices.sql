-- Requests whose price differs between the first and the last row of their week's quotes.
WITH versions AS (
    SELECT sku, year_num, week_num,
           list(min_canc_price * 0.99 ORDER BY loaded_at, ret_net_1_price NULLS FIRST,
                ret_net_2_price NULLS FIRST, ret_net_3_price NULLS FIRST) AS prices
    FROM {{quote_rows}}
    GROUP BY ALL
)
SELECT batch_idx, dates::VARCHAR AS dates, sku, user_id,
       coalesce(prices[1], last_train_price) AS old_price,
       coalesce(prices[-1], last_train_price) AS new_price
FROM {{request_days requests=price_requests}}
JOIN versions USING (sku, year_num, week_num)
LEFT JOIN {{last_prices}} USING (sku)
WHERE abs(old_price - new_price) > 0.000001 OR (old_price IS NULL) <> (new_price IS NULL)
