-- Favorites, inspections and spending per buyer.
WITH activity AS (
    SELECT buyer_id, property_id AS saved FROM favorites
    UNION ALL BY NAME SELECT buyer_id, inspection_id, inspection_date FROM inspections
    UNION ALL BY NAME SELECT buyer_id, amount, sale_date FROM sale_transactions
)
SELECT buyer_id, count(DISTINCT saved) AS favourite_cnt,
       count(DISTINCT inspection_id) AS inspection_cnt, sum(amount) AS total_purchased,
       max(inspection_date) AS last_inspection, max(sale_date) AS last_purchase
FROM buyers LEFT JOIN activity USING (buyer_id)
GROUP BY buyer_id
