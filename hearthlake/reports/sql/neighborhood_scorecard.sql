-- Supply, demand, median price and school quality per neighborhood.
WITH offers AS (
    FROM homes WHERE property_id IN (SELECT property_id FROM listings WHERE status = 'available')
),
different_schools AS (SELECT DISTINCT * FROM schools)
SELECT id AS neighborhood_id,
       (SELECT count(*) FROM homes WHERE neighborhood_id = id) AS home_cnt,
       (SELECT count(*) FROM offers WHERE neighborhood_id = id) AS on_market_cnt,
       (SELECT median(price) FROM offers WHERE neighborhood_id = id) AS median_price,
       (SELECT count(*) FROM buyers WHERE preferred_neighborhood_id = id) AS buyer_cnt,
       (
           SELECT count(*) FROM buyers
           WHERE preferred_neighborhood_id = id
             AND budget >= (SELECT min(price) FROM offers WHERE neighborhood_id = id)
       ) AS able_buyer_cnt,
       (SELECT count(*) FROM different_schools WHERE neighborhood_id = id) AS school_cnt,
       (
           SELECT avg(rating) FROM different_schools
           WHERE neighborhood_id = id AND rating BETWEEN 1 AND 10
       ) AS avg_school_rating
FROM (SELECT neighborhood_id AS id FROM neighborhoods)
