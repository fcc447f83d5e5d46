-- Each product's price from the median markup or price of the other products in its category.
WITH products AS (
    SELECT *, last_price / unit_cost AS markup
    FROM (
        SELECT sku_id AS sku, [min(ui3_code), min(ui2_code), min(ui1_code), ''] AS codes
        FROM sku_catalog WHERE sku_id IS NOT NULL GROUP BY ALL
    )
    LEFT JOIN (
        SELECT sku, last_train_price AS last_price FROM {{last_prices}} WHERE last_train_price > 0
    ) USING (sku)
    LEFT JOIN (
        SELECT sku, median(wholesale_cost) AS unit_cost
        FROM wholesale_costs WHERE wholesale_cost > 0 AND NOT isnan(wholesale_cost) GROUP BY ALL
    ) USING (sku)
),
choices AS (
    SELECT own.sku, own.last_price, own.unit_cost, level, count(peer.sku) AS peers,
           if(own.unit_cost IS NULL, median(peer.last_price), own.unit_cost * median(peer.markup))
               AS price
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS level FROM products) own
    LEFT JOIN products peer
        ON peer.codes[level] = own.codes[level] AND peer.sku <> own.sku AND peer.markup IS NOT NULL
    GROUP BY own.sku, own.last_price, own.unit_cost, level
)
SELECT sku, last_price, unit_cost, ['ui3_code', 'ui2_code', 'ui1_code', 'all'][level] AS basis,
       peers, price
FROM choices
WHERE peers >= 5 OR level = 4
QUALIFY level = min(level) OVER (PARTITION BY sku)
