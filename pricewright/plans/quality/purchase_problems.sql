-- The purchases with at least one problem.
SELECT dates, sku, user_id, price,
       list_filter([
           CASE WHEN dates IS NULL OR sku IS NULL THEN 'null_key' END,
           CASE WHEN user_id IS NULL THEN 'null_user' END,
           CASE WHEN price IS NULL THEN 'no_price' END,
           CASE WHEN price <= 0 THEN 'price_not_positive' END,
           CASE WHEN sku IS NOT NULL AND product.sku IS NULL THEN 'unknown_sku' END,
           CASE WHEN dates < creation_date THEN 'before_creation' END,
           CASE WHEN dates > expiration_date THEN 'after_expiration' END
       ], lambda problem: problem IS NOT NULL) AS problems
FROM {{clean_purchases}}
LEFT JOIN {{products}} product USING (sku)
WHERE len(problems) > 0
