-- The first five and last five purchases in load order.
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY loaded_at, dates, sku, user_id, price) AS place,
           greatest(count(*) OVER () - 5, 0) AS before_tail
    FROM {{clean_purchases}}
)
SELECT 'head' AS side, place::INT AS slot, dates, sku, user_id, price FROM numbered WHERE place <= 5
UNION ALL
SELECT 'tail', (place - before_tail)::INT, dates, sku, user_id, price
FROM numbered
WHERE place > before_tail
