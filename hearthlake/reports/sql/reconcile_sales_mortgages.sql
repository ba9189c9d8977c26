-- Sales and mortgages paired by id, with the first thing that is wrong with each pair.
SELECT coalesce(transaction_id, mortgage_id) AS deal_id, amount, loan_amount,
       CASE
           WHEN mortgage_id IS NULL THEN 'sale_only'
           WHEN transaction_id IS NULL THEN 'mortgage_only'
           WHEN s.buyer_id IS DISTINCT FROM m.buyer_id
             OR s.property_id IS DISTINCT FROM m.property_id THEN 'other_parties'
           WHEN amount IS NULL OR loan_amount IS NULL THEN 'no_amount'
           WHEN abs(loan_amount::DECIMAL(24, 6) - 0.8 * amount::DECIMAL(24, 6)) > 0.01
               THEN 'other_share'
           ELSE 'ok'
       END AS finding
FROM sale_transactions s FULL JOIN mortgages m ON mortgage_id = transaction_id
