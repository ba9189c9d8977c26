-- Mortgages with the sales of their home to their buyer, numbered per home.
SELECT mortgage_id, transaction_id, property_id, buyer_id, loan_amount, interest_rate, term_years,
       amount AS sale_price, sale_date,
       row_number() OVER (
           PARTITION BY property_id
           ORDER BY coalesce(sale_date, DATE '2025-06-19'), mortgage_id, transaction_id
       ) AS history_no
FROM mortgages LEFT JOIN sale_transactions USING (buyer_id, property_id)
