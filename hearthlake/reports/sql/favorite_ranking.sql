-- All homes numbered by how many different buyers saved them.
WITH counted AS (
    SELECT property_id, address,
           (SELECT count(DISTINCT buyer_id) FROM favorites WHERE property_id = h.property_id)
               AS favorite_cnt
    FROM homes h
)
SELECT *, row_number() OVER (ORDER BY favorite_cnt DESC, property_id) AS favorite_rank
FROM counted
