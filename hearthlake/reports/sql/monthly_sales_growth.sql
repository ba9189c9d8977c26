-- Revenue per month and its growth, which is rounded in whole numbers to stay exact.
WITH totals AS (
    SELECT date_trunc('month', sale_date)::DATE AS month,
           sum((amount::DECIMAL(24, 6) * 1000000)::HUGEINT) AS total
    FROM sale_transactions
    GROUP BY ALL
),
steps AS (SELECT *, lag(total) OVER (ORDER BY month NULLS LAST) AS base FROM totals)
SELECT month, total::DOUBLE / 1e6 AS total_sales, base::DOUBLE / 1e6 AS prev_month,
       (
           sign(total - base) * sign(base)
           * ((20000 * abs(total - base) + abs(base)) // nullif(2 * abs(base), 0))
       )::DOUBLE / 100 AS pct_change
FROM steps
