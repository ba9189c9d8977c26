-- Homes whose neighborhood differs from the longest name in their address.
WITH detected AS (
    SELECT property_id, h.neighborhood_id AS old_neighborhood_id,
           first(n.neighborhood_id ORDER BY length(n.name) DESC, n.neighborhood_id) AS neighborhood_id
    FROM homes h
    JOIN neighborhoods n ON like_escape(lower(address), '%' || lower(n.name) || '%', '\')
    GROUP BY 1, 2
)
SELECT * FROM detected WHERE neighborhood_id IS DISTINCT FROM old_neighborhood_id
