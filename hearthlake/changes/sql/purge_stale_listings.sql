-- The listings that remain when sold ones older than eighteen months are deleted.
SELECT * FROM listings WHERE (listing_date < DATE '2023-12-19' AND status = 'sold') IS NOT TRUE
