-- A new available listing for each home that is off the market.
SELECT property_id,
       (SELECT coalesce(max(listing_id), 0) FROM listings) + row_number() OVER (ORDER BY property_id)
           AS listing_id,
       DATE '2025-06-19' AS listing_date, 'available' AS status, 1::BIGINT AS active_cnt
FROM (
    SELECT property_id FROM homes EXCEPT SELECT property_id FROM listings WHERE status = 'available'
)
