-- The outcome of each sale request, with what an accepted one adds and closes.
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY request_seq)
              + (SELECT coalesce(max(transaction_id), 0) FROM sale_transactions) AS id
    FROM (SELECT DISTINCT * FROM change_requests WHERE kind = 'sale')
),
decided AS (
    SELECT *, CASE
                  WHEN buyer_id IS NOT NULL AND buyer_id NOT IN (SELECT buyer_id FROM buyers)
                      THEN 'unknown_buyer'
                  WHEN property_id IS NOT NULL AND property_id NOT IN (SELECT property_id FROM homes)
                      THEN 'unknown_property'
                  WHEN id IN (SELECT mortgage_id FROM mortgages) THEN 'mortgage_id_taken'
                  ELSE 'accepted'
              END AS outcome
    FROM numbered
)
SELECT request_seq, outcome, id AS transaction_id,
       make_timestamp(epoch_us(requested_at))::DATE AS sale_date, 0.8 * amount AS loan_amount,
       coalesce(interest_rate, 4.5) AS interest_rate, coalesce(term_years, 30) AS term_years,
       if(
           row_number() OVER (PARTITION BY property_id ORDER BY request_seq) = 1,
           (
               SELECT count(*) FROM listings
               WHERE property_id = decided.property_id AND status IS DISTINCT FROM 'sold'
           ),
           0
       ) AS listings_closed
FROM decided
WHERE outcome = 'accepted'
UNION ALL BY NAME
SELECT request_seq, outcome FROM decided WHERE outcome <> 'accepted'
