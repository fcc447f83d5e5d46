-- Each selling week with every rival's latest quote up to it.
WITH weeks AS (SELECT DISTINCT sku, year_num, week_num FROM {{sku_days}}),
latest AS (
    SELECT w.*, rival, quote, (q.year_num, q.week_num) < (w.year_num, w.week_num) AS is_carried
    FROM weeks w JOIN {{rival_quotes}} q USING (sku)
    WHERE (q.year_num, q.week_num) <= (w.year_num, w.week_num)
    QUALIFY row_number() OVER (
        PARTITION BY sku, w.year_num, w.week_num, rival ORDER BY q.year_num DESC, q.week_num DESC
    ) = 1
)
SELECT sku, year_num, week_num,
       max(quote) FILTER (rival = 1) AS ret_net_1_price,
       max(quote) FILTER (rival = 2) AS ret_net_2_price,
       max(quote) FILTER (rival = 3) AS ret_net_3_price,
       (count(*) FILTER (is_carried))::INT AS carried,
       (ret_net_1_price + ret_net_2_price + ret_net_3_price) / 3 AS mean_canc_price
FROM weeks LEFT JOIN latest USING (sku, year_num, week_num)
GROUP BY sku, year_num, week_num
