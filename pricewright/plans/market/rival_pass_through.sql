-- Slope and correlation of each rival's weekly price moves on the own ones, by category and lag.
WITH prices AS (
    SELECT sku, 0 AS rival, date_trunc('week', dates)::DATE AS monday, median(price) AS price
    FROM {{clean_purchases}}
    WHERE price > 0
    GROUP BY ALL
    UNION ALL
    SELECT sku, rival, monday, quote
    FROM (
        SELECT *, try(date_trunc('week', make_date(year_num, 1, 4))::DATE + 7 * (week_num - 1))
                      AS monday
        FROM {{rival_quotes}}
    )
    WHERE isoyear(monday) = year_num
),
moves AS (
    SELECT now.sku, now.rival, now.monday, ln(now.price / earlier.price) AS move
    FROM prices now
    JOIN prices earlier
        ON earlier.sku = now.sku AND earlier.rival = now.rival AND earlier.monday = now.monday - 7
),
estimates AS (
    SELECT category, other.rival, ((other.monday - own.monday) // 7)::INT AS lag_weeks,
           count(*) AS pairs, regr_slope(other.move, own.move) AS slope,
           corr(other.move, own.move) AS r,
           least(max(own.move) - min(own.move), max(other.move) - min(other.move)) >= 1e-9 AS vary
    FROM moves own
    JOIN moves other USING (sku)
    LEFT JOIN {{products}} USING (sku)
    WHERE own.rival = 0 AND other.rival > 0 AND abs(other.monday - own.monday) <= 28
    GROUP BY ALL
)
SELECT category, rival, lag_weeks, pairs,
       if(vary, if(abs(slope) <= 1e-9, 0, slope), NULL) AS pass_through,
       if(vary, if(abs(r) <= 1e-9, 0, r), NULL) AS correlation
FROM estimates
