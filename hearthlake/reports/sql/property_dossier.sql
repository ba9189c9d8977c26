-- Sales, mortgages and listings of the properties that sale requests name.
WITH records (record_type, record_id, property_id, buyer_id, amount, record_date, status) AS (
    SELECT 'sale', transaction_id, property_id, buyer_id, amount, sale_date, NULL
    FROM sale_transactions
    UNION ALL
    SELECT 'mortgage', mortgage_id, property_id, buyer_id, loan_amount, NULL, NULL FROM mortgages
    UNION ALL
    SELECT 'listing', listing_id, property_id, NULL, NULL, listing_date, status FROM listings
)
SELECT * FROM records
WHERE property_id IN (SELECT property_id FROM change_requests WHERE kind IN ('sale', 'financed_sale'))
