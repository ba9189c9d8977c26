-- For each sale request, whether its home is on the market, unsold, affordable and uncontested.
WITH requests AS (
    SELECT DISTINCT request_seq, buyer_id, property_id
    FROM change_requests WHERE kind IN ('sale', 'financed_sale')
)
SELECT request_seq, buyer_id, property_id,
       NOT EXISTS (FROM listings WHERE property_id = r.property_id AND status = 'available')
           AS off_market,
       EXISTS (FROM sale_transactions WHERE property_id = r.property_id) AS sold_before,
       (price > budget) IS TRUE AS over_budget,
       EXISTS (FROM requests WHERE property_id = r.property_id AND request_seq < r.request_seq)
           AS requested_before
FROM requests r LEFT JOIN homes USING (property_id) LEFT JOIN buyers USING (buyer_id)
