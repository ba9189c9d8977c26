-- Neighborhoods ranked by mean price. Means are compared by cross-multiplying.
WITH totals AS (
    SELECT neighborhood_id, name, count(price)::HUGEINT AS n,
           sum((price::DECIMAL(24, 6) * 1000000)::HUGEINT) AS total
    FROM homes JOIN neighborhoods USING (neighborhood_id)
    GROUP BY ALL
)
SELECT neighborhood_id, name,
       (sign(total) * ((abs(total) + 500000 * n) // (1000000 * nullif(n, 0))))::DOUBLE AS avg_price,
       1 + (
           SELECT count(*) FROM totals other
           WHERE (other.n = 0 AND own.n > 0) OR other.total * own.n > own.total * other.n
       ) AS price_rank
FROM totals own
