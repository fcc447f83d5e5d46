-- Year-end requests priced under the calendar year and under the ISO year.
WITH quotes AS {{quote_rows}}
SELECT *,
       (SELECT min(min_canc_price) * 0.99 FROM quotes q
        WHERE q.sku = r.sku AND year_num = year(dates)
          AND week_num = week(dates)) AS calendar_price,
       (SELECT min(min_canc_price) * 0.99 FROM quotes q
        WHERE q.sku = r.sku AND year_num = isoyear(dates)
          AND week_num = week(dates)) AS iso_price
FROM (
    SELECT dates, sku, count(*) AS requests
    FROM {{request_days requests=price_requests}}
    WHERE sku IS NOT NULL AND year(dates) <> isoyear(dates)
    GROUP BY ALL
) r
