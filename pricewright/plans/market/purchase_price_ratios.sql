-- Each purchase's price over the cheapest rival's: the values whose quantiles are estimated.
SELECT category, price / quote AS ratio
FROM {{clean_purchases}}
JOIN {{cheapest_quotes}} USING (sku, year_num, week_num)
LEFT JOIN {{products}} USING (sku)
WHERE price > 0
