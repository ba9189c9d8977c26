-- Homes without an available listing.
SELECT property_id, (SELECT count(*) FROM listings WHERE property_id = h.property_id) AS listing_cnt
FROM homes h
WHERE NOT EXISTS (FROM listings WHERE property_id = h.property_id AND status = 'available')
