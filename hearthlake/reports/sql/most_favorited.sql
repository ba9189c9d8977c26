-- The fifteen homes saved by the most different buyers.
SELECT property_id, address,
       (SELECT count(DISTINCT buyer_id) FROM favorites WHERE property_id = h.property_id)
           AS favorite_cnt
FROM homes h
ORDER BY 3 DESC, 1
LIMIT 15
