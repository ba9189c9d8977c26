-- Each different seller row with what inserting them one after another does to it.
WITH RECURSIVE completed AS (
    SELECT coalesce(
               seller_id,
               (SELECT coalesce(max(seller_id), 0) FROM sellers) + row_number() OVER (
                   PARTITION BY seller_id ORDER BY property_id, email, name
               )
           ) AS seller_id,
           name, email, property_id
    FROM (SELECT DISTINCT * FROM sellers)
),
offered AS (
    SELECT row_number() OVER (ORDER BY seller_id, property_id, email, name) AS row_no, *,
           property_id IS NULL OR property_id IN (SELECT property_id FROM homes) AS home_known
    FROM completed
),
claims AS (
    SELECT row_no, seller_id, unnest([1, 2, 3]) AS rule,
           unnest([seller_id::VARCHAR, email, property_id::VARCHAR]) AS value
    FROM offered
),
rivals AS (
    SELECT later.row_no, rule, earlier.row_no AS rival_no, earlier.seller_id AS held_by
    FROM claims later JOIN claims earlier USING (rule, value)
    WHERE earlier.row_no < later.row_no
),
contested AS (
    SELECT row_number() OVER (ORDER BY row_no) AS step, row_no, list(rival_no) AS rival_nos
    FROM rivals GROUP BY row_no
),
played(step, refused) AS (
    SELECT 0::BIGINT, coalesce(list(row_no), []) FROM offered WHERE NOT home_known
    UNION ALL
    SELECT c.step, if(list_has_all(refused, rival_nos), refused, list_append(refused, row_no))
    FROM played p JOIN contested c ON c.step = p.step + 1
),
clashes AS (
    SELECT row_no, min(rule) AS rule, arg_min(held_by, rule) AS held_by
    FROM rivals
    WHERE rival_no NOT IN (SELECT unnest(arg_max(refused, step)) FROM played)
    GROUP BY row_no
)
SELECT row_no, seller_id, name, email, property_id,
       coalesce(
           ['duplicate_id', 'duplicate_email', 'duplicate_property'][rule],
           if(home_known, 'inserted', 'unknown_property')
       ) AS outcome,
       held_by
FROM offered LEFT JOIN clashes USING (row_no)
