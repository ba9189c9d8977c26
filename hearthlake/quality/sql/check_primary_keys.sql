-- Primary keys that are null or repeated.
WITH versions (table_name, key_1, key_2, copies) AS (
    SELECT 'agents', agent_id, NULL, n
    FROM (SELECT *, count(*) AS n FROM agents GROUP BY ALL)
    UNION ALL
    SELECT 'neighborhoods', neighborhood_id, NULL, n
    FROM (SELECT *, count(*) AS n FROM neighborhoods GROUP BY ALL)
    UNION ALL
    SELECT 'buyers', buyer_id, NULL, n
    FROM (SELECT *, count(*) AS n FROM buyers GROUP BY ALL)
    UNION ALL
    SELECT 'homes', property_id, NULL, n
    FROM (SELECT *, count(*) AS n FROM homes GROUP BY ALL)
    UNION ALL
    SELECT 'sellers', seller_id, NULL, n
    FROM (SELECT *, count(*) AS n FROM sellers GROUP BY ALL)
    UNION ALL
    SELECT 'listings', listing_id, NULL, n
    FROM (SELECT *, count(*) AS n FROM listings GROUP BY ALL)
    UNION ALL
    SELECT 'schools', school_id, NULL, n
    FROM (SELECT *, count(*) AS n FROM schools GROUP BY ALL)
    UNION ALL
    SELECT 'inspections', inspection_id, NULL, n
    FROM (SELECT *, count(*) AS n FROM inspections GROUP BY ALL)
    UNION ALL
    SELECT 'mortgages', mortgage_id, NULL, n
    FROM (SELECT *, count(*) AS n FROM mortgages GROUP BY ALL)
    UNION ALL
    SELECT 'sale_transactions', transaction_id, NULL, n
    FROM (SELECT *, count(*) AS n FROM sale_transactions GROUP BY ALL)
    UNION ALL
    SELECT 'favorites', buyer_id, property_id, n
    FROM (SELECT *, count(*) AS n FROM favorites GROUP BY ALL)
)
SELECT table_name, key_1, key_2,
       if(key_1 IS NULL OR table_name = 'favorites' AND key_2 IS NULL, 'null_key', 'duplicate_key')
           AS violation,
       sum(copies)::BIGINT AS row_cnt, count(*) AS distinct_rows
FROM versions
GROUP BY ALL
HAVING violation = 'null_key' OR row_cnt > 1
