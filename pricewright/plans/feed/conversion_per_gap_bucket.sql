-- How often offers sell at each distance from the cheapest rival.
SELECT CASE WHEN quote IS NOT NULL
            THEN least(26, greatest(14, floor(20 * price / quote)))::INT END AS gap_bucket,
       count(*) AS offers, sum(bought)::BIGINT AS sold, avg(bought) AS conversion,
       sum(price * bought) AS revenue
FROM {{quoted_offers}}
GROUP BY ALL
