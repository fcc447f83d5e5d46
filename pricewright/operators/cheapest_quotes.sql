-- The lowest positive price of any rival for a SKU and week.
SELECT sku, year_num, week_num, min(quote) AS quote FROM {{rival_quotes}} GROUP BY ALL
