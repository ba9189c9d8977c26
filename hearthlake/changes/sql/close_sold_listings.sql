-- Available listings whose home was sold between their date and the export.
SELECT listing_id, property_id, listing_date, 'sold' AS status, min(sale_date) AS sold_on
FROM listings JOIN sale_transactions USING (property_id)
WHERE listings.status = 'available' AND sale_date BETWEEN listing_date AND DATE '2025-06-19'
GROUP BY listing_id, property_id, listing_date
