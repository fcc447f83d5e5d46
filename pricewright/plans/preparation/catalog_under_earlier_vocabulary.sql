-- The catalog encoded with the values of the products created before November 2019.
WITH vocabulary AS (
    SELECT coalesce(list(name), []) AS known
    FROM {{catalog_indicators}}
    WHERE first_created < DATE '2019-11-01'
)
SELECT sku, list_filter(all_hot, lambda name: list_contains(known, name)) AS hot_indicators,
       [regexp_extract(name, '^(fincode|ui1_code|vendor|brand_code)')
        FOR name IN all_hot IF NOT list_contains(known, name)] AS unseen_columns,
       len(known)::INT AS indicator_count
FROM (
    SELECT sku, hot_indicators AS all_hot, (SELECT known FROM vocabulary) AS known
    FROM {{encoded_catalog}}
)
