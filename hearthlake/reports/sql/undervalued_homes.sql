-- Homes below their neighborhood's mean price, compared without dividing.
SELECT property_id, address, price
FROM homes
WHERE neighborhood_id IS NOT NULL
WINDOW nearby AS (PARTITION BY neighborhood_id)
QUALIFY price::DECIMAL(24, 6) * count(price) OVER nearby < sum(price::DECIMAL(24, 6)) OVER nearby
