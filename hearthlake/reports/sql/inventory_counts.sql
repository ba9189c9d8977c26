-- The number of homes and of listings.
SELECT count(*) AS total_properties, (SELECT count(*) FROM listings) AS total_listings FROM homes
