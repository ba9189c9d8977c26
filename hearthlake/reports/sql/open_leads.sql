-- Buyers who inspected something and bought nothing.
SELECT buyer_id, name
FROM buyers
WHERE buyer_id IN (SELECT buyer_id FROM inspections EXCEPT SELECT buyer_id FROM sale_transactions)
