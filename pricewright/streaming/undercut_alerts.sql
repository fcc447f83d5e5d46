-- The rival prices that are more than 10% under the own price before their load day.
SELECT DISTINCT q.*, d.price AS own_price
FROM {{positive_rival_prices}} q
ASOF JOIN (FROM {{sku_days}} WHERE price IS NOT NULL) d ON d.sku = q.sku AND q.loaded_on > d.dates
WHERE 0.9 * d.price - rival_price > 0.000001
