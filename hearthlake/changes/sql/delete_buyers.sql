-- The buyers that are deleted, with the number of rows that depend on each.
WITH doomed (id) AS (
    SELECT buyer_id FROM buyers
    INTERSECT SELECT buyer_id FROM change_requests WHERE kind = 'delete_buyer'
)
SELECT id AS buyer_id,
       (SELECT count(*) FROM inspections WHERE buyer_id = id) AS inspections_deleted,
       (SELECT count(*) FROM mortgages WHERE buyer_id = id) AS mortgages_deleted,
       (SELECT count(*) FROM sale_transactions WHERE buyer_id = id) AS sales_deleted,
       (SELECT count(*) FROM favorites WHERE buyer_id = id) AS favorites_deleted
FROM doomed
