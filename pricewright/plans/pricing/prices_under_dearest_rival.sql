-- Requests priced 1% under the dearest rival, or at the last price.
SELECT dates::VARCHAR AS dates, sku, user_id, max_related AS price
FROM {{request_prices requests=price_requests}}
