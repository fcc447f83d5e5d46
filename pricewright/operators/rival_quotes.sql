-- Each rival's lowest positive price for a SKU and week.
SELECT sku, year_num, week_num, rival, min(rival_price) AS quote
FROM {{positive_rival_prices}}
GROUP BY ALL
