-- Purchases with NaN read as null, and their calendar fields.
SELECT * REPLACE (if(isnan(price), NULL, price) AS price),
       year(dates)::INT AS year_num, month(dates)::INT AS month_num, week(dates)::INT AS week_num
FROM purchases
