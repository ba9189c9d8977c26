-- Revenue, growth and rank per neighborhood and month.
WITH totals AS (
    SELECT neighborhood_id, date_trunc('month', sale_date)::DATE AS month, count(*) AS sale_cnt,
           sum((amount::DECIMAL(24, 6) * 1000000)::HUGEINT) AS total
    FROM sale_transactions JOIN homes USING (property_id)
    WHERE sale_date IS NOT NULL AND amount IS NOT NULL AND neighborhood_id IS NOT NULL
    GROUP BY ALL
),
steps AS (
    SELECT *, lag(total) OVER (PARTITION BY neighborhood_id ORDER BY month) AS base FROM totals
)
SELECT neighborhood_id, month, sale_cnt,
       total::DOUBLE / 1e6 AS total_sales, base::DOUBLE / 1e6 AS prev_month,
       (
           sign(total - base) * sign(base)
           * ((20000 * abs(total - base) + abs(base)) // nullif(2 * abs(base), 0))
       )::DOUBLE / 100 AS pct_change,
       rank() OVER (PARTITION BY month ORDER BY total DESC) AS month_rank
FROM steps
