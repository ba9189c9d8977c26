-- Listings of the homes whose address a request to add a home repeats.
SELECT listing_id, address, h.property_id, price, bedrooms, bathrooms,
       (SELECT name FROM neighborhoods WHERE neighborhood_id = h.neighborhood_id) AS neighborhood,
       status, listing_date
FROM listings
JOIN homes h ON h.property_id = listings.property_id
WHERE address IN (SELECT address FROM change_requests WHERE kind = 'add_property')
