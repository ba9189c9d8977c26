-- The neighborhoods that are deleted, with the number of rows that depend on each.
WITH doomed (id) AS (
    SELECT neighborhood_id FROM neighborhoods
    INTERSECT SELECT neighborhood_id FROM change_requests WHERE kind = 'delete_neighborhood'
)
SELECT id AS neighborhood_id,
       (SELECT count(*) FROM schools WHERE neighborhood_id = id) AS schools_deleted,
       (SELECT count(*) FROM homes WHERE neighborhood_id = id) AS homes_detached,
       (SELECT count(*) FROM buyers WHERE preferred_neighborhood_id = id) AS buyers_detached
FROM doomed
