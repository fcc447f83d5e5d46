-- Units per promoted calendar day over units per other day.
WITH days AS {{sku_days}},
calendar AS (
    SELECT sku, unnest(generate_series(min(dates), max(dates), INTERVAL 1 DAY))::DATE AS dates
    FROM days
    GROUP BY sku
),
flagged AS (
    SELECT sku, coalesce(num_purchases, 0) AS units,
           EXISTS (FROM promo_weeks p
                   WHERE p.sku = c.sku AND p.year_num = year(c.dates) AND p.week_num = week(c.dates)
                     AND p.discount > 0 AND NOT isnan(p.discount)) AS promoted
    FROM calendar c LEFT JOIN days USING (sku, dates)
)
SELECT sku, count(*) FILTER (promoted) AS promo_days, count(*) FILTER (NOT promoted) AS other_days,
       sum(if(promoted, units, 0))::BIGINT AS promo_units,
       sum(if(promoted, 0, units))::BIGINT AS other_units,
       promo_units / promo_days / (nullif(other_units, 0) / other_days) AS uplift
FROM flagged
GROUP BY sku
HAVING promo_days > 0
