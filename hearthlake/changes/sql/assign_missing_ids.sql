-- The different sellers, with new ids for those who have none.
SELECT coalesce(
           seller_id,
           (SELECT coalesce(max(seller_id), 0) FROM sellers) + row_number() OVER (
               PARTITION BY seller_id
               ORDER BY property_id NULLS LAST, email NULLS LAST, name NULLS LAST
           )
       ) AS seller_id,
       name, email, property_id, s.seller_id IS NULL AS assigned
FROM (SELECT DISTINCT * FROM sellers) s
