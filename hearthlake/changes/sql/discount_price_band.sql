-- All prices before and after the standard promotion.
SELECT property_id, neighborhood_id, price AS old_price,
       if(discounted, 0.97 * price, price) AS price, discounted
FROM (
    SELECT *, (neighborhood_id = 12 AND price >= 400000 AND price <= 600000) IS TRUE AS discounted
    FROM homes
)
