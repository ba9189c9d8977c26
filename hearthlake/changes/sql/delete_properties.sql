-- The homes that are deleted, with the number of rows that depend on each.
WITH doomed (id) AS (
    SELECT property_id FROM homes
    INTERSECT SELECT property_id FROM change_requests WHERE kind = 'delete_property'
)
SELECT id AS property_id,
       (SELECT count(*) FROM listings WHERE property_id = id) AS listings_deleted,
       (SELECT count(*) FROM inspections WHERE property_id = id) AS inspections_deleted,
       (SELECT count(*) FROM mortgages WHERE property_id = id) AS mortgages_deleted,
       (SELECT count(*) FROM sale_transactions WHERE property_id = id) AS sales_deleted,
       (SELECT count(*) FROM favorites WHERE property_id = id) AS favorites_deleted,
       (SELECT count(*) FROM sellers WHERE property_id = id) AS sellers_detached
FROM doomed
