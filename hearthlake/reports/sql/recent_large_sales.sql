-- Sales above 400,000 from thirty days before the export onwards.
SELECT * EXCLUDE (property_id)
FROM sale_transactions
WHERE amount > 400000 AND sale_date >= DATE '2025-05-20'
