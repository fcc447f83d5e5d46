-- Accepted requests with their matching quotes and their price under each strategy.
SELECT r.*, min_canc_price, max_canc_price, mean_canc_price, last_train_price,
       coalesce(min_canc_price * 0.99, last_train_price) AS min_related,
       coalesce(max_canc_price * 0.99, last_train_price) AS max_related,
       coalesce(mean_canc_price, last_train_price) AS mean
FROM {{request_days}} r
LEFT JOIN {{quote_rows}} USING (sku, year_num, week_num)
LEFT JOIN {{last_prices}} USING (sku)
WHERE NOT is_rejected
