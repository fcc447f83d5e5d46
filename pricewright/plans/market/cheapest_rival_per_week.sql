-- How often each rival is the cheapest among the SKUs that several quote.
SELECT year_num, week_num, rival, count(*) AS quoted_skus,
       count(*) FILTER (rivals > 1) AS contested_skus,
       count(*) FILTER (rivals > 1 AND quote = lowest) AS cheapest_skus,
       cheapest_skus / nullif(contested_skus, 0) AS cheapest_share
FROM (
    SELECT *, count(*) OVER w AS rivals, min(quote) OVER w AS lowest
    FROM {{rival_quotes}}
    WINDOW w AS (PARTITION BY sku, year_num, week_num)
)
GROUP BY year_num, week_num, rival
