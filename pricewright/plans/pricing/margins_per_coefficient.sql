-- Offered value and margin of the requests with a quote and a cost, for 42 settings.
WITH quotes AS (
    SELECT sku, year_num, week_num, unnest(['min_related', 'max_related']) AS strategy,
           unnest([min(min_canc_price), max(max_canc_price)]) AS quote
    FROM {{quote_rows}}
    GROUP BY sku, year_num, week_num
),
counted AS (
    SELECT strategy, quote, wholesale_cost
    FROM {{request_days requests=price_requests}}
    JOIN quotes USING (sku, year_num, week_num)
    JOIN {{unit_costs}} USING (sku, year_num, month_num, week_num)
    WHERE quote IS NOT NULL AND wholesale_cost IS NOT NULL
),
settings AS (
    SELECT strategy, unnest(range(90, 111))::INT AS coef_percent
    FROM (VALUES ('min_related'), ('max_related')) names (strategy)
)
SELECT strategy, coef_percent, count(quote) AS requests,
       coalesce(sum(quote * coef_percent / 100), 0) AS offered_value,
       coalesce(sum(quote * coef_percent / 100 - wholesale_cost), 0) AS margin,
       count(*) FILTER (wholesale_cost - quote * coef_percent / 100 > 0.000001) AS below_cost
FROM settings LEFT JOIN counted USING (strategy)
GROUP BY ALL
