-- Population stability index of the label and each feature by month, against the training rows.
WITH features AS (
    SELECT *, date_trunc('month', dates)::DATE AS month_start FROM {{demand_features}}
),
cells AS (
    SELECT column_name, month_start, value
    FROM (
        SELECT month_start, COLUMNS(* EXCLUDE (dates, month_start, sku, creation_date,
                                               expiration_date, hot_indicators))::DOUBLE
        FROM features
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (month_start))))
    UNION ALL
    SELECT name, month_start, list_contains(hot_indicators, name)::DOUBLE
    FROM (
        SELECT month_start, hot_indicators,
               unnest((SELECT list(name) FROM {{catalog_indicators}})) AS name
        FROM features
    )
),
deciles AS (
    SELECT column_name, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (
        SELECT column_name, list_sort(list(value)) AS sorted
        FROM cells WHERE month_start <> '2019-11-01' AND value IS NOT NULL GROUP BY ALL
    )
),
filled AS (
    SELECT column_name, month_start, count(*) AS n,
           if(value IS NULL, 10, coalesce(len([e FOR e IN edges IF value - e > 0.000001]), 0))
               AS bin
    FROM cells LEFT JOIN deciles USING (column_name)
    GROUP BY ALL
),
bins AS (
    SELECT column_name, month_start, bin, coalesce(n, 0) AS own,
           if(month_start = '2019-11-01', 0, own) AS usual
    FROM (SELECT DISTINCT column_name, month_start, unnest(range(11)) AS bin FROM filled)
    LEFT JOIN filled USING (column_name, month_start, bin)
),
shares AS (
    SELECT *, (own + 0.5) / (sum(own) OVER (PARTITION BY column_name, month_start) + 5.5) AS p,
           (sum(usual) OVER (PARTITION BY column_name, bin) + 0.5)
               / (sum(usual) OVER (PARTITION BY column_name) + 5.5) AS q
    FROM bins
)
SELECT column_name, month_start, sum(own)::BIGINT AS row_count,
       sum(if(bin = 10, own, 0))::BIGINT AS null_count, sum((p - q) * ln(p / q)) AS psi
FROM shares
GROUP BY ALL
