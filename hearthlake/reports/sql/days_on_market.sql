-- Each sale with the latest listing of its home on or before the sale date.
SELECT transaction_id, listing_id, (sale_date - listing_date)::INT AS days_on_market,
       amount / nullif(price, 0) AS sale_to_ask
FROM sale_transactions s
LEFT JOIN homes h ON h.property_id = s.property_id
LEFT JOIN listings l ON l.property_id = s.property_id AND listing_date <= sale_date
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY listing_date DESC, listing_id) = 1
