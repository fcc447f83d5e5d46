-- Requests priced at the mean of all three rivals, or at the last price.
SELECT dates::VARCHAR AS dates, sku, user_id, mean AS price
FROM {{request_prices requests=price_requests}}
