-- The financed sales that go through. A failed request uses up its sale id and its audit id.
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY request_seq) AS audit_id,
           audit_id + (SELECT coalesce(max(transaction_id), 0) FROM sale_transactions) AS id
    FROM (SELECT DISTINCT * FROM change_requests WHERE kind = 'financed_sale')
)
SELECT request_seq, id AS transaction_id, buyer_id, property_id, amount, 0.8 * amount AS loan_amount,
       concat('Sale recorded for property ', property_id) AS note,
       make_timestamp(epoch_us(requested_at)) AS logged_at, audit_id
FROM numbered
WHERE (buyer_id IS NULL OR buyer_id IN (SELECT buyer_id FROM buyers))
  AND (property_id IS NULL OR property_id IN (SELECT property_id FROM homes))
  AND id NOT IN (SELECT mortgage_id FROM mortgages)
