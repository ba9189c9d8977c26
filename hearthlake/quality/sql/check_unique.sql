-- Values of unique columns that several different rows hold.
WITH held (table_name, column_name, shared_value) AS (
    SELECT 'agents', 'email', email FROM (SELECT DISTINCT * FROM agents)
    UNION ALL SELECT 'buyers', 'email', email FROM (SELECT DISTINCT * FROM buyers)
    UNION ALL SELECT 'sellers', 'email', email FROM (SELECT DISTINCT * FROM sellers)
    UNION ALL SELECT 'sellers', 'property_id', property_id::TEXT FROM (SELECT DISTINCT * FROM sellers)
)
SELECT *, count(*) AS row_cnt FROM held WHERE shared_value IS NOT NULL GROUP BY ALL HAVING row_cnt > 1
