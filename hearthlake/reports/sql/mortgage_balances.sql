-- Monthly payment and balance of each annuity loan in June 2025.
WITH loans AS (
    SELECT mortgage_id, loan_amount, interest_rate / 1200 AS r, 12 * term_years::BIGINT AS n,
           (
               SELECT min(sale_date) FROM sale_transactions
               WHERE buyer_id = m.buyer_id AND property_id = m.property_id
           ) AS start_date
    FROM mortgages m
    WHERE loan_amount > 0 AND interest_rate >= 0 AND term_years > 0
),
aged AS (
    SELECT *, CASE WHEN start_date IS NOT NULL THEN
                  least(n, greatest(0, date_diff('month', start_date, DATE '2025-06-19')))
              END AS k
    FROM loans
)
SELECT mortgage_id,
       if(r = 0, loan_amount / n, loan_amount * r / (1 - pow(1 + r, -n))) AS monthly_payment,
       start_date, k::INT AS payments_made,
       loan_amount * if(r = 0, (n - k) / n, (1 - pow(1 + r, k - n)) / (1 - pow(1 + r, -n))) AS balance
FROM aged
