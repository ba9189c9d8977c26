-- Price summary per neighborhood, and its school rating if it has homes.
SELECT neighborhood_id, count(property_id) AS property_cnt, avg(price) AS avg_price,
       min(price) AS min_price, max(price) AS max_price,
       avg(school_rating) FILTER (property_id IS NOT NULL) AS avg_school
FROM neighborhoods LEFT JOIN homes USING (neighborhood_id)
GROUP BY neighborhood_id
