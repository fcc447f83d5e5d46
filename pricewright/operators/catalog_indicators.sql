-- The name of every indicator, with the first creation date of a product that has it.
SELECT code || '_' || value AS name, min(creation_date) AS first_created
FROM (UNPIVOT sku_catalog ON fincode, ui1_code, vendor, brand_code INTO NAME code VALUE value)
WHERE value <> ''
GROUP BY ALL
