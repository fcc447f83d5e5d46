-- Requests priced from the quotes loaded by their day, or from earlier purchases.
WITH requests AS (SELECT * FROM {{request_days requests=price_requests}} WHERE dates IS NOT NULL),
quotes AS (
    SELECT r.dates, sku, loaded_on, min(min_canc_price) * 0.99 AS rival_price
    FROM requests r JOIN {{quote_rows}} USING (sku, year_num, week_num)
    WHERE loaded_on <= r.dates
    GROUP BY r.dates, sku, loaded_on, loaded_at
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY r.dates, sku)
),
history AS (
    SELECT r.dates, r.sku, max(d.dates) AS sold_on, arg_max(d.price, d.dates) AS own_price
    FROM (SELECT DISTINCT dates, sku FROM requests) r
    JOIN {{sku_days}} d ON d.sku = r.sku AND d.dates < r.dates AND d.price IS NOT NULL
    GROUP BY r.dates, r.sku
)
SELECT dates, sku, user_id, coalesce(rival_price, own_price) AS price,
       CASE WHEN rival_price IS NOT NULL THEN 'rivals'
            WHEN own_price IS NOT NULL THEN 'history' ELSE 'none' END AS price_source,
       CASE WHEN rival_price IS NOT NULL THEN loaded_on ELSE sold_on END AS basis_date
FROM requests
LEFT JOIN quotes USING (dates, sku)
LEFT JOIN history USING (dates, sku)
