-- The outputs of a run that was stopped after the train set and then resumed.
WITH stored AS (
    SELECT 'prepared_catalog' AS output_name, sku FROM {{encoded_catalog}}
    UNION ALL SELECT 'train_set', sku FROM {{demand_features}}
    UNION ALL SELECT model_table, sku FROM {{price_model_tables}}
    UNION ALL SELECT 'priced_requests', sku FROM {{prices_under_cheapest_rival}}
    UNION ALL SELECT 'rejected_requests', sku
              FROM {{request_days requests=price_requests}} WHERE is_rejected
),
outputs (output_name, reused) AS (
    VALUES ('prepared_catalog', true), ('train_set', true), ('rival_stats', false),
           ('last_price', false), ('priced_requests', false), ('rejected_requests', false)
)
SELECT output_name, count(stored.output_name) AS row_count, count(DISTINCT sku) AS sku_count, reused
FROM outputs LEFT JOIN stored USING (output_name)
GROUP BY ALL
