-- The feedback records that can be learned from, with the cheapest rival's quote.
SELECT *
FROM {{request_days requests=decoded_feedback}}
LEFT JOIN {{cheapest_quotes}} USING (sku, year_num, week_num)
WHERE price > 0 AND bought IN (0, 1) AND dates IS NOT NULL
