-- Foreign key values without a parent row.
WITH mentions (table_name, column_name, missing_id, parent_table) AS (
    SELECT 'homes', 'agent_id', agent_id, 'agents' FROM homes
    UNION ALL
    SELECT 'homes', 'neighborhood_id', neighborhood_id, 'neighborhoods' FROM homes
    UNION ALL
    SELECT 'buyers', 'preferred_neighborhood_id', preferred_neighborhood_id, 'neighborhoods' FROM buyers
    UNION ALL
    SELECT 'sellers', 'property_id', property_id, 'homes' FROM sellers
    UNION ALL
    SELECT 'listings', 'property_id', property_id, 'homes' FROM listings
    UNION ALL
    SELECT 'schools', 'neighborhood_id', neighborhood_id, 'neighborhoods' FROM schools
    UNION ALL
    SELECT 'inspections', 'property_id', property_id, 'homes' FROM inspections
    UNION ALL
    SELECT 'inspections', 'buyer_id', buyer_id, 'buyers' FROM inspections
    UNION ALL
    SELECT 'mortgages', 'buyer_id', buyer_id, 'buyers' FROM mortgages
    UNION ALL
    SELECT 'mortgages', 'property_id', property_id, 'homes' FROM mortgages
    UNION ALL
    SELECT 'sale_transactions', 'buyer_id', buyer_id, 'buyers' FROM sale_transactions
    UNION ALL
    SELECT 'sale_transactions', 'property_id', property_id, 'homes' FROM sale_transactions
    UNION ALL
    SELECT 'favorites', 'buyer_id', buyer_id, 'buyers' FROM favorites
    UNION ALL
    SELECT 'favorites', 'property_id', property_id, 'homes' FROM favorites
),
parents (parent_table, missing_id) AS (
    SELECT 'agents', agent_id FROM agents
    UNION ALL SELECT 'neighborhoods', neighborhood_id FROM neighborhoods
    UNION ALL SELECT 'buyers', buyer_id FROM buyers
    UNION ALL SELECT 'homes', property_id FROM homes
)
SELECT *, count(*) AS row_cnt
FROM mentions ANTI JOIN parents USING (parent_table, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
