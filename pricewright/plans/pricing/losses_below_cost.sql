-- The SKU-days on which undercutting the cheapest rival loses money.
SELECT dates, sku, wholesale_cost, count(*) AS losing_rows, min(min_related) AS lowest_price,
       sum(wholesale_cost - min_related) AS total_loss
FROM {{request_prices requests=price_requests}}
JOIN {{unit_costs}} USING (sku, year_num, month_num, week_num)
WHERE wholesale_cost - min_related > 0.000001
GROUP BY ALL
