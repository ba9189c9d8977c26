-- For each column set, its groups and how many of them repeat or hold different rows.
WITH groups (table_name, determinant, size, versions) AS (
    SELECT 'agents', 'agent_id', count(*), count(DISTINCT t)
        FROM agents t GROUP BY agent_id
    UNION ALL SELECT 'neighborhoods', 'neighborhood_id', count(*), count(DISTINCT t)
        FROM neighborhoods t GROUP BY neighborhood_id
    UNION ALL SELECT 'buyers', 'buyer_id', count(*), count(DISTINCT t)
        FROM buyers t GROUP BY buyer_id
    UNION ALL SELECT 'homes', 'property_id', count(*), count(DISTINCT t)
        FROM homes t GROUP BY property_id
    UNION ALL SELECT 'sellers', 'seller_id', count(*), count(DISTINCT t)
        FROM sellers t GROUP BY seller_id
    UNION ALL SELECT 'listings', 'listing_id', count(*), count(DISTINCT t)
        FROM listings t GROUP BY listing_id
    UNION ALL SELECT 'schools', 'school_id', count(*), count(DISTINCT t)
        FROM schools t GROUP BY school_id
    UNION ALL SELECT 'inspections', 'inspection_id', count(*), count(DISTINCT t)
        FROM inspections t GROUP BY inspection_id
    UNION ALL SELECT 'mortgages', 'mortgage_id', count(*), count(DISTINCT t)
        FROM mortgages t GROUP BY mortgage_id
    UNION ALL SELECT 'sale_transactions', 'transaction_id', count(*), count(DISTINCT t)
        FROM sale_transactions t GROUP BY transaction_id
    UNION ALL SELECT 'favorites', 'buyer_id', count(*), count(DISTINCT t)
        FROM favorites t GROUP BY buyer_id
    UNION ALL SELECT 'listings', 'property_id,listing_date', count(*), count(DISTINCT t)
        FROM listings t GROUP BY property_id, listing_date
    UNION ALL SELECT 'homes', 'address', count(*), count(DISTINCT t)
        FROM homes t GROUP BY address
    UNION ALL SELECT 'homes', 'address,neighborhood_id', count(*), count(DISTINCT t)
        FROM homes t GROUP BY address, neighborhood_id
    UNION ALL SELECT 'schools', 'neighborhood_id', count(*), count(DISTINCT t)
        FROM schools t GROUP BY neighborhood_id
    UNION ALL SELECT 'sale_transactions', 'property_id', count(*), count(DISTINCT t)
        FROM sale_transactions t GROUP BY property_id
    UNION ALL SELECT 'sale_transactions', 'property_id,sale_date', count(*), count(DISTINCT t)
        FROM sale_transactions t GROUP BY property_id, sale_date
    UNION ALL SELECT 'favorites', 'property_id', count(*), count(DISTINCT t)
        FROM favorites t GROUP BY property_id
    UNION ALL SELECT 'favorites', 'buyer_id,property_id', count(*), count(DISTINCT t)
        FROM favorites t GROUP BY buyer_id, property_id
)
SELECT table_name, determinant, count(*) AS group_cnt,
       count(*) FILTER (size > 1) AS repeated_groups,
       count(*) FILTER (versions > 1) AS conflicting_groups,
       conflicting_groups = 0 AS determines_row, repeated_groups = 0 AS is_key
FROM groups
GROUP BY table_name, determinant
