-- Rows, nulls and distinct values of every column of the six inputs.
WITH cells AS (
    SELECT 'purchases' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM purchases)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'sku_catalog', * FROM (SELECT COLUMNS(*)::VARCHAR FROM sku_catalog)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'competitor_prices', * FROM (SELECT COLUMNS(*)::VARCHAR FROM competitor_prices)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'promo_weeks', * FROM (SELECT COLUMNS(*)::VARCHAR FROM promo_weeks)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'sales_plan', * FROM (SELECT COLUMNS(*)::VARCHAR FROM sales_plan)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'wholesale_costs', * FROM (SELECT COLUMNS(*)::VARCHAR FROM wholesale_costs)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
),
normalized AS (
    SELECT *, CASE WHEN table_name = 'sku_catalog' THEN text
                   WHEN text = '-0.0' THEN '0.0'
                   WHEN text NOT LIKE '%nan' THEN text END AS value
    FROM cells
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count
FROM normalized
GROUP BY ALL
