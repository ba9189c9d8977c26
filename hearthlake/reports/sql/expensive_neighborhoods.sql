-- Names with a mean price above 500,000. Means are rounded in whole millionths to stay exact.
WITH totals AS (
    SELECT name, count(*) AS listing_cnt, count(price)::HUGEINT AS n,
           sum((price::DECIMAL(24, 6) * 1000000)::HUGEINT) AS millionths
    FROM homes JOIN neighborhoods USING (neighborhood_id)
    GROUP BY name
)
SELECT name, listing_cnt, ((millionths + 5000 * n) // (10000 * n))::DOUBLE / 100 AS avg_price
FROM totals
WHERE millionths > n * 500000 * 1000000
