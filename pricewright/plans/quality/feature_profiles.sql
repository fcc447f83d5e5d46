-- Missing values, range and mean of the label, each numeric feature and each indicator.
WITH features AS {{demand_features}},
cells AS (
    SELECT column_name, value
    FROM (
        SELECT COLUMNS(* EXCLUDE (dates, sku, creation_date, expiration_date,
                                  hot_indicators))::DOUBLE
        FROM features
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT name, list_contains(hot_indicators, name)::DOUBLE
    FROM (
        SELECT hot_indicators, unnest((SELECT list(name) FROM {{catalog_indicators}})) AS name
        FROM features
    )
)
SELECT column_name, count(value) AS filled_count, count(*) - count(value) AS null_count,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM cells
GROUP BY ALL
