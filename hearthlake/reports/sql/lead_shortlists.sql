-- The three dearest affordable, unsold and unseen homes on the market for each open lead.
WITH leads AS (
    FROM buyers
    WHERE buyer_id IN (SELECT buyer_id FROM inspections EXCEPT SELECT buyer_id FROM sale_transactions)
),
offers AS (
    FROM homes
    WHERE property_id IN (
        SELECT property_id FROM listings WHERE status = 'available'
        EXCEPT SELECT property_id FROM sale_transactions
    )
)
SELECT buyer_id,
       (row_number() OVER (PARTITION BY buyer_id ORDER BY price DESC, property_id))::INT AS pick_no,
       property_id, price, budget
FROM leads JOIN offers ON neighborhood_id = preferred_neighborhood_id AND price <= budget
WHERE NOT EXISTS (
    FROM inspections WHERE buyer_id = leads.buyer_id AND property_id = offers.property_id
)
QUALIFY pick_no <= 3
