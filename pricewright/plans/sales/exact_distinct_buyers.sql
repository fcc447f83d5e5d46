-- The exact figures that the buyer sketches estimate.
SELECT ['sku_month', 'sku', 'month', 'total'][grouping(sku, month_start) + 1] AS grain,
       sku, month_start, count(*) AS units, count(DISTINCT user_id) AS buyers
FROM (SELECT *, date_trunc('month', dates)::DATE AS month_start FROM purchases)
WHERE dates IS NOT NULL AND sku IS NOT NULL AND user_id IS NOT NULL
GROUP BY CUBE (sku, month_start)
