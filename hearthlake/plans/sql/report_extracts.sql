-- Size and key spread of the six extracts.
WITH keys (extract_name, key) AS (
    SELECT 'good_schools', neighborhood_id::TEXT FROM neighborhoods WHERE school_rating >= 8
    UNION ALL SELECT 'neighborhood_prices', neighborhood_id::TEXT FROM homes
    UNION ALL SELECT 'agent_homes', agent_id::TEXT FROM homes
    UNION ALL SELECT 'available_listings', property_id::TEXT FROM listings WHERE status = 'available'
    UNION ALL SELECT 'property_favorites', property_id::TEXT FROM favorites
    UNION ALL SELECT 'large_sales', sale_date::TEXT FROM sale_transactions WHERE amount > 400000
),
extracts (extract_name) AS (
    VALUES ('good_schools'), ('neighborhood_prices'), ('agent_homes'), ('available_listings'),
           ('property_favorites'), ('large_sales')
)
SELECT extract_name, coalesce(sum(n), 0)::BIGINT AS row_cnt, count(key) AS key_cnt,
       coalesce(max(n) FILTER (key IS NULL), 0) AS null_key_cnt,
       coalesce(max(n) FILTER (key IS NOT NULL), 0) AS max_key_rows
FROM extracts LEFT JOIN (SELECT *, count(*) AS n FROM keys GROUP BY ALL) USING (extract_name)
GROUP BY extract_name
