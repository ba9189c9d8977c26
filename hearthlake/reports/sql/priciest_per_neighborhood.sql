-- The dearest home of each neighborhood; a missing price counts as the highest.
SELECT property_id, neighborhood_id, price
FROM homes
QUALIFY row_number() OVER (
    PARTITION BY neighborhood_id ORDER BY price DESC NULLS FIRST, property_id
) = 1
