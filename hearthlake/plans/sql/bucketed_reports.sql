-- The expensive neighborhood names and the idle agents, one report below the other.
WITH totals AS (
    SELECT name, count(*) AS listing_cnt, count(price)::HUGEINT AS n,
           sum((price::DECIMAL(24, 6) * 1000000)::HUGEINT) AS millionths
    FROM homes JOIN neighborhoods USING (neighborhood_id)
    GROUP BY name
),
off_market AS (FROM homes ANTI JOIN (FROM listings WHERE status = 'available') USING (property_id))
SELECT 'expensive_neighborhoods' AS report, name, listing_cnt,
       ((millionths + 5000 * n) // (10000 * n))::DOUBLE / 100 AS avg_price, NULL::BIGINT AS agent_id
FROM totals
WHERE millionths > n * 500000 * 1000000
UNION ALL
SELECT 'idle_agents', name, NULL, NULL, agent_id
FROM agents a
WHERE NOT EXISTS (FROM homes WHERE agent_id = a.agent_id)
   OR EXISTS (FROM off_market WHERE agent_id = a.agent_id)
