-- The largest id of each table, plus 1.
WITH largest (table_name, column_name, id) AS (
    SELECT 'agents', 'agent_id', max(agent_id) FROM agents
    UNION ALL SELECT 'neighborhoods', 'neighborhood_id', max(neighborhood_id) FROM neighborhoods
    UNION ALL SELECT 'buyers', 'buyer_id', max(buyer_id) FROM buyers
    UNION ALL SELECT 'homes', 'property_id', max(property_id) FROM homes
    UNION ALL SELECT 'sellers', 'seller_id', max(seller_id) FROM sellers
    UNION ALL SELECT 'listings', 'listing_id', max(listing_id) FROM listings
    UNION ALL SELECT 'schools', 'school_id', max(school_id) FROM schools
    UNION ALL SELECT 'inspections', 'inspection_id', max(inspection_id) FROM inspections
    UNION ALL SELECT 'mortgages', 'mortgage_id', max(mortgage_id) FROM mortgages
    UNION ALL SELECT 'sale_transactions', 'transaction_id', max(transaction_id) FROM sale_transactions
)
SELECT table_name, column_name, coalesce(id, 0) + 1 AS next_id FROM largest
