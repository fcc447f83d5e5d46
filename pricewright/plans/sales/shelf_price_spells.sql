-- Runs of successive selling days with the same most frequent price.
WITH prices AS (
    SELECT sku, dates, price, count(*) AS times_paid, count(user_id) AS units
    FROM {{clean_purchases}}
    WHERE dates IS NOT NULL AND sku IS NOT NULL AND price > 0
    GROUP BY ALL
),
shelf AS (
    SELECT sku, dates, first(price ORDER BY times_paid DESC, price) AS shelf_price,
           sum(units) AS units
    FROM prices
    GROUP BY ALL
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY sku ORDER BY dates)
            - row_number() OVER (PARTITION BY sku, shelf_price ORDER BY dates) AS run
    FROM shelf
)
SELECT sku, min(dates) AS first_day, max(dates) AS last_day, shelf_price,
       count(*) AS selling_days, sum(units)::BIGINT AS units,
       shelf_price / lag(shelf_price) OVER (PARTITION BY sku ORDER BY min(dates)) AS change_ratio
FROM runs
GROUP BY sku, shelf_price, run
