-- The outcome of each request to add a neighborhood.
WITH offers AS (
    SELECT DISTINCT *, coalesce(school_rating BETWEEN 1 AND 10, true) AS rating_ok
    FROM change_requests WHERE kind = 'add_neighborhood'
)
SELECT request_seq,
       CASE
           WHEN neighborhood_id IS NULL THEN 'null_id'
           WHEN NOT rating_ok THEN 'bad_rating'
           WHEN neighborhood_id IN (
               SELECT neighborhood_id FROM neighborhoods
               UNION SELECT neighborhood_id FROM offers WHERE rating_ok AND request_seq < o.request_seq
           ) THEN 'duplicate_id'
           ELSE 'inserted'
       END AS outcome,
       neighborhood_id, name, school_rating, air_quality_index, crime_float
FROM offers o
