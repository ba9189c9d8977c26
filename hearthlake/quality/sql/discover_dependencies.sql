-- For each ordered pair of columns, the rows that keep the first from determining the second.
WITH cells AS (
    FROM (SELECT 'homes' AS table_name, property_id AS row_id, COLUMNS(*)::TEXT FROM homes)
    UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE (table_name, row_id))))
    UNION ALL
    FROM (SELECT 'listings' AS table_name, listing_id AS row_id, COLUMNS(*)::TEXT FROM listings)
    UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE (table_name, row_id))))
    UNION ALL
    FROM (SELECT 'mortgages' AS table_name, mortgage_id AS row_id, COLUMNS(*)::TEXT FROM mortgages)
    UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE (table_name, row_id))))
),
unsigned AS (SELECT * REPLACE (if(text = '-0.0', '0.0', text) AS text) FROM cells),
together AS (
    SELECT table_name, a.name AS determinant, b.name AS dependent, a.text, b.text, count(*) AS n
    FROM unsigned a JOIN unsigned b USING (table_name, row_id)
    WHERE a.name <> b.name
    GROUP BY ALL
),
groups AS (
    SELECT table_name, determinant, dependent, text, sum(n) AS size, max(n) AS commonest
    FROM together
    GROUP BY ALL
)
SELECT table_name, determinant, dependent, count(*) AS group_cnt,
       sum(size - commonest)::BIGINT AS rows_to_remove,
       rows_to_remove = 0 AND group_cnt < sum(size) AS breaks_normal_form
FROM groups
GROUP BY table_name, determinant, dependent
