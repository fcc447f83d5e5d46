-- The ten best-selling SKUs of each category and month.
SELECT category, month_start, (row_number() OVER (chart ORDER BY units DESC, sku))::INT AS place,
       sku, units, units / sum(units) OVER chart AS unit_share
FROM (
    SELECT sku, date_trunc('month', dates)::DATE AS month_start, count(*) AS units
    FROM purchases
    WHERE dates IS NOT NULL AND sku IS NOT NULL AND user_id IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN {{products}} USING (sku)
WINDOW chart AS (PARTITION BY category, month_start)
QUALIFY place <= 10
